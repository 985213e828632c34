"""Licence notices in documents, found by the Dice coefficient of word bigrams.

Known notices are compared with windows of words over the whole text, after lower-casing and removing punctuation, so
a notice is found inside a sentence, across line breaks and in the midst of a longer text. A window that reaches the
threshold holds a certain share of the notice's bigrams, which leaves few places to compare: texts without any of the
bigrams that cannot all be missing are passed over by one regular expression, and windows start only where enough
bigrams of the notice are near. All of it is one projection of built-in functions: no join, no shuffle.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

# Notices and the licences they name. Short statements first, then the opening terms of full licence texts.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
)

# A character between words; dots stay only inside numbers, so that versions are whole words.
_BETWEEN = r"[^\p{L}\p{N}.+]|\.(?!\p{N})"
_HIT = "array<struct<minus_dice:double,minus_length:int,licence:string,start:int>>"


def _notice_words(notice: str) -> list[str]:
    return [w for w in re.split(r"[^\w.+]+|\.(?!\d)", notice.lower()) if w]


def _with(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _best_window(bigrams: Column, start: Column, notice: Column) -> Column:
    """The window from ``start`` that is most like the notice; of equal ones the shortest."""
    def grow(window: Column) -> Column:
        # A bigram counts where it stands first in the window: both sides are sets.
        steps = F.transform(window, lambda h, i: F.struct(
            (F.array_position(window, h) == i + 1).cast("int").alias("new"),
            F.array_contains(notice["bigrams"], h).cast("int").alias("known")))

        def longer(best: Column, step: Column) -> Column:
            size, shared = best["size"] + step["new"], best["shared"] + step["new"] * step["known"]
            dice = 2.0 * shared / (notice["size"] + size)
            return F.struct((best["n"] + 1).alias("n"), size.alias("size"), shared.alias("shared"),
                            F.greatest(best["dice"], dice).alias("dice"),
                            F.when(dice > best["dice"], best["n"] + 1).otherwise(best["length"]).alias("length"))

        return F.aggregate(steps, F.struct(*[F.lit(0).alias(c) for c in ("n", "size", "shared")],
                                           F.lit(0.0).alias("dice"), F.lit(0).alias("length")), longer)

    best = _with(F.slice(bigrams, start, notice["reach"]), grow)
    return _with(best, lambda b: F.struct((-b["dice"]).alias("minus_dice"), (-b["length"]).alias("minus_length"),
                                          notice["licence"].alias("licence"), start.alias("start")))


def _add_apart(kept: Column, hit: Column) -> Column:
    """``kept`` and the hit, unless it shares words with one of them."""
    meets = F.exists(kept, lambda k: (k["start"] <= hit["start"] - hit["minus_length"])
                     & (hit["start"] <= k["start"] - k["minus_length"]))
    return F.when(meets, kept).otherwise(F.concat(kept, F.array(hit)))


def find_notices(text: Column, min_dice: float = MIN_DICE, notices=NOTICES) -> Column:
    """Array of ``(line, licence, dice, passage)`` for every passage that matches a notice with at least ``min_dice``.

    Passages are in order of the text and share no words; where several would, the best counts (ties: the longest, then
    the first licence by name). ``line`` is 0 for a passage that runs over several lines. A null or empty text gives an
    empty array."""
    # A set of `small` bigrams can reach the threshold only against up to small * slack others.
    slack = (2 - min_dice) / min_dice
    known, telling, every = [], {}, {}
    for licence, notice in notices:
        words = _notice_words(notice)
        pairs = {pair: F.xxhash64(*map(F.lit, pair)) for pair in zip(words, words[1:])}
        every |= pairs
        least = math.ceil(len(pairs) / slack - 1e-9)
        # With `least` bigrams present, one of any len(pairs) - least + 1 is; long ones are rare elsewhere.
        for first, second in sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p))[:len(pairs) - least + 1]:
            telling.setdefault(first, set()).add(second)
        known.append(F.struct(
            F.lit(licence).alias("licence"), F.lit(len(pairs)).alias("size"), F.lit(least).alias("least"),
            F.lit(int((len(words) - 1) * slack)).alias("reach"), F.array(*pairs.values()).alias("bigrams")))
    branches = "|".join(rf"{re.escape(first)}[^\p{{L}}\p{{N}}]+(?:{'|'.join(map(re.escape, sorted(seconds)))})"
                        for first, seconds in sorted(telling.items()))

    def hits(bigrams: Column) -> Column:
        near = F.filter(F.transform(bigrams, lambda h, i: F.struct(h.alias("h"), (i + 1).alias("at"))),
                        lambda b: b["h"].isin(*every.values()))

        def of_notice(near: Column, notice: Column) -> Column:
            places = F.filter(near, lambda b: F.array_contains(notice["bigrams"], b["h"]))["at"]
            starts = _with(places, lambda at: F.filter(at, lambda start, i: F.coalesce(
                F.get(at, i + notice["least"] - 1) - start < notice["reach"], F.lit(False))))
            return F.transform(starts, lambda start: _best_window(bigrams, start, notice))

        found = _with(near, lambda near: F.flatten(F.transform(F.array(*known), lambda notice: of_notice(near, notice))))
        good = F.array_sort(F.filter(found, lambda hit: hit["minus_dice"] <= -min_dice))
        return F.aggregate(good, F.array().cast(_HIT), _add_apart)

    words = F.transform(F.split(text, f"(?:{_BETWEEN})++"), F.lower)
    bigrams = _with(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))
    # Every word with what follows it up to the next, in the same places as the words.
    pieces = F.split(text, f"(?<={_BETWEEN})(?!{_BETWEEN})")

    def shown(hit: Column, pieces: Column) -> Column:
        passage = F.regexp_replace(F.array_join(F.slice(pieces, hit["start"], 1 - hit["minus_length"]), ""), r"\s+$", "")
        before = F.array_join(F.slice(pieces, 1, hit["start"] - 1), "")
        return F.struct(F.when(F.contains(passage, F.lit("\n")), 0).otherwise(F.size(F.split(before, "\n"))).alias("line"),
                        hit["licence"].alias("licence"), (-hit["minus_dice"]).alias("dice"), passage.alias("passage"))

    def with_passages(found: Column) -> Column:
        in_order = F.array_sort(found, lambda a, b: a["start"] - b["start"])
        return F.when(F.size(found) > 0, _with(pieces, lambda p: F.transform(in_order, lambda hit: shown(hit, p))))

    result = F.when(F.lower(text).rlike(f"(?<![a-z0-9])(?:{branches})"), _with(_with(bigrams, hits), with_passages))
    return F.coalesce(result, F.array().cast("array<struct<line:int,licence:string,dice:double,passage:string>>"))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_dice: float = MIN_DICE) -> DataFrame:
    """One row per document: ``id_col, licences, notices``; documents without a notice have empty arrays.

    ``notices`` lists every matching passage, ``licences`` the distinct licences in order of name. Repeated
    rows are scanned each for itself and other columns are not read.
    """
    return docs.select(F.col(id_col), find_notices(F.col(text_col), min_dice).alias("notices")).select(
        id_col, F.array_sort(F.array_distinct(F.col("notices.licence"))).alias("licences"), "notices")
