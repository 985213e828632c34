"""Boilerplate lines per site and licence notices (texts made up for the test)."""

import textwrap

from pyspark.sql import functions as F

from recordweave.llm import boilerplate_lines, licence_scan
from tests.llm.rows import documents, odd_texts


def test_only_lines_frequent_on_their_own_site_go(spark):
    rows = [(i, "big", f"Home | About\nstory {i}\n\n Home | About \nshared by few" if i % 10 == 0 else f"Home | About\nstory {i}", 1)
            for i in range(40)]
    rows += [(100 + i, "other", f"Home | About\nnews {i}" if i == 0 else f"news {i}", 1) for i in range(30)]
    rows += [(200 + i, "small", "the same\nthree pages", 1) for i in range(3)]
    rows += [(500 + i, "mirror", "a notice\nwith many copies" if i < 30 else f"own text {i}", 1) for i in range(60)]
    rows += [(300 + i, None, f"Cookies\nnull {i}", 1) for i in range(12)] + [(400, "big", None, 1), (401, None, "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, site string, text string, pages int")
    got = {r.page_id: (r.text, r.lines) for r in
           boilerplate_lines.drop_boilerplate(pages, "site", dropped_col="lines").collect()}
    assert len(got) == len(rows)
    assert got[1] == ("story 1", 1)
    assert got[10] == ("story 10\n\nshared by few", 2)
    assert got[100] == ("Home | About\nnews 0", 0)
    assert got[200] == ("the same\nthree pages", 0)
    assert got[300] == ("null 0", 1)
    assert got[500] == ("a notice\nwith many copies", 0)
    assert got[400] == (None, 0) and got[401] == ("", 0)


def test_small_sites_lose_their_boilerplate_too(spark):
    rows = [(i, "three", f"Menu\nstory {i}") for i in range(3)]
    rows += [(100 + i, "copies", f"Menu\nstory {i % 9}") for i in range(200)]
    rows += [(400 + i, "middle", f"Menu\nstory {i}" if i < 5 else f"story {i}") for i in range(29)]
    rows += [(500, "single", "Menu\nstory")]
    pages = spark.createDataFrame(rows, "page_id long, site string, text string")
    got = {r.page_id: r.text for r in boilerplate_lines.drop_boilerplate(pages, "site").collect()}
    assert got == {i: text if site == "single" else text.removeprefix("Menu\n") for i, site, text in rows}


def test_html_becomes_one_line_per_block(spark):
    html = ("<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style><script>var t='<p>no</p>';</script></head>"
            "<body><!-- <p>no</p> --><nav><ul><li><a href='/x'>Menu</a></li></ul></nav><p>One <b>bold</b>\nline<br>two &lt;3</p></body></html>")
    df = spark.createDataFrame([(html,), ("plain",), (None,), ("<p>never closed",)], "html string")
    got = [r[0] for r in df.select(boilerplate_lines.html_lines(F.col("html"))).collect()]
    assert got == ["A & B\nMenu\nOne bold line\ntwo <3", "plain", None, "never closed"]


def dice(a, b):
    words = [licence_scan._notice_words(t) for t in (a, b)]
    one, two = (set(zip(w, w[1:])) for w in words)
    return 2 * len(one & two) / (len(one) + len(two)) if one or two else 0


def test_notices_are_found_line_by_line(spark):
    lines = {
        "Released under the MIT License.": ["MIT"],
        "released UNDER the  mit license": ["MIT"],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "The license of this shop was renewed under the new law.": [],
        "under the MIT": [],
        "License": [],
    }
    texts = [f"Some text before.\n{line}\nAnd after it." for line in lines] + list(lines)
    got = {r.doc_id: r for r in licence_scan.scan_licences(documents(spark, texts)).collect()}
    for i, (line, licences) in enumerate([*lines.items(), *lines.items()]):
        assert got[i].licences == licences
        best = max(dice(line, notice) for _, notice in licence_scan.NOTICES)
        assert [round(n.dice, 9) for n in got[i].notices] == ([round(best, 9)] if best >= 0.8 else [])
        assert [n.passage for n in got[i].notices] == ([line] if licences else [])


def test_whole_notices_and_odd_texts(spark):
    notices = [text for _, text in licence_scan.NOTICES]
    texts = notices + odd_texts()
    got = {r.doc_id: r for r in licence_scan.scan_licences(documents(spark, texts)).collect()}
    assert all(got[i].notices[0].dice == 1.0 for i in range(len(notices)))
    assert all(got[i].licences == [] for i in range(len(notices), len(texts)))
    wrapped = notices[18].replace(" ", "\n", 30)
    row = licence_scan.scan_licences(documents(spark, [wrapped])).first()
    assert (row.licences, row.notices[0].line) == (["MIT"], 0)


def test_notices_inside_sentences_and_longer_texts(spark):
    mit = next(text for licence, text in licence_scan.NOTICES if licence == "MIT" and len(text) > 200)
    header = "\n".join(f" * {line}" for line in textwrap.wrap(mit, 70))
    story = "Words of the story and to the end of it.\n" * 40
    cases = [
        ("This project is licensed under the MIT License.", [("MIT", 1, "licensed under the MIT License.")]),
        ("Intro\nCopyright 2024 Example. Released under the MIT License. All rights reserved.",
         [("MIT", 2, "Released under the MIT License.")]),
        (f"/*\n * Copyright 2024 Example\n *\n{header}\n */\n{story}", [("MIT", 0, header[3:])]),
        (f"{story}The code is licensed under the Apache\nLicense, Version 2.0. The docs are licensed under CC BY 4.0.",
         [("Apache-2.0", 0, "licensed under the Apache\nLicense, Version 2.0."), ("CC-BY-4.0", 42, "licensed under CC BY 4.0.")]),
        (". " * 20_000 + "_Released under the MIT License_", [("MIT", 1, "Released under the MIT License_")]),
        ("They were released under the new law and the licence of the shop was MIT blue.", []),
    ]
    got = {r.doc_id: r.notices for r in licence_scan.scan_licences(documents(spark, [text for text, _ in cases])).collect()}
    for i, (_, expected) in enumerate(cases):
        passages = [(n.licence, n.line, n.passage.removesuffix("\n */")) for n in got[i]]
        assert passages == expected
        assert all(n.dice == 1 for n in got[i])


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert boilerplate_lines.drop_boilerplate(nothing, "source").columns == nothing.columns
    assert boilerplate_lines.drop_boilerplate(nothing, "source").count() == 0
    assert licence_scan.scan_licences(nothing).count() == 0
