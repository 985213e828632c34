"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut at two places drawn from its id into prefix, middle and suffix, and the middle goes last. Cuts fall
between units: a word with the white space before it, or white space at the end of the text.

Units are found eight bytes at a time. A text's UTF-8 bytes are read as 64-bit words, and a few additions and masks on
a word set the top bit of every byte that ends a unit. Counting those bits per word and summing the counts tells
which word holds the n-th end, and only that word is looked at bit by bit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BATCH_BYTES = 4 << 20

# The same value in all eight bytes of a word.
_ONES = 0x0101010101010101
_TOPS = np.uint64(0x80 * _ONES)


def _all(byte: int) -> np.uint64:
    return np.uint64(byte * _ONES)


def unit_ends(text: bytes) -> np.ndarray:
    """The text as 64-bit words in which exactly the top bits of unit-ending bytes are set."""
    size = len(text)
    # At least one space follows the text, so its last word ends like any other.
    words = np.frombuffer(text.ljust(size // 8 * 8 + 8, b" "), "<u8")
    low = words & ~_TOPS
    # No sum of seven bits and these constants leaves its byte; its top bit tells whether the byte reaches a bound.
    tab_to_return = (low + _all(0x80 - 0x09)) & ~(low + _all(0x80 - 0x0E))
    space = ~((low ^ _all(0x20)) + _all(0x7F))
    white = (tab_to_return | space) & ~words & _TOPS
    white_next = white >> np.uint64(8)
    white_next[:-1] |= white[1:] << np.uint64(56)
    ends = ~white & white_next & _TOPS
    if size:
        last, bit = (size - 1) // 8, np.uint64(0x80 << (size - 1) % 8 * 8)
        ends[last] |= white[last] & bit
    return ends


class UnitIndex:
    """Number of units in a text, and the byte at which the first n of them end."""

    def __init__(self, text: bytes) -> None:
        self.ends = unit_ends(text)
        self.until = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)
        self.count = int(self.until[-1])

    def end_of(self, n: int) -> int:
        if not n:
            return 0
        word = int(np.searchsorted(self.until, n))
        bits = int(self.ends[word])
        for _ in range(n - 1 - (int(self.until[word - 1]) if word else 0)):
            bits &= bits - 1
        return word * 8 + (bits & -bits).bit_length() // 8


def _draws(seed: int, doc_id: object) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4]) for at in range(0, 16, 4)]


def _arrange(text: bytes, draws: list[int], percent: int, suffix_first_percent: int) -> tuple:
    """``(units, form, text, prefix characters, middle characters)``."""
    units = UnitIndex(text)
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not text or p in text or s in text or m in text or draws[2] % 100 >= percent:
        return units.count, "plain", text, None, None
    first, second = sorted(units.end_of(draw % (units.count + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    suffix_first = draws[3] % 100 < suffix_first_percent
    parts = (s, suffix, p, prefix, m, middle) if suffix_first else (p, prefix, s, suffix, m, middle)
    return units.count, "spm" if suffix_first else "psm", b"".join(parts), len(prefix.decode()), len(middle.decode())


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50,
              suffix_first_percent: int = 80) -> DataFrame:
    """One row per document: ``id_col, units, form, text_col, prefix_chars, middle_chars``.

    ``percent`` of the documents are rearranged, and of those ``suffix_first_percent`` have form 'spm' (``<S>`` suffix
    ``<P>`` prefix ``<M>`` middle), the others 'psm' (``<P>`` prefix ``<S>`` suffix ``<M>`` middle). Empty texts and texts that
    already hold a marker stay 'plain', with null lengths. The draws depend on ``seed`` and the document's id alone, so
    reruns agree and rows with the same id and text come out the same. A null text counts as empty, a null id as an
    empty string. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, size = [], [], 0

        def batch(id_type: pa.DataType) -> pa.RecordBatch:
            columns = zip(*rows)
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                              ["id", "units", "form", "text", "prefix_chars", "middle_chars"])

        for docs_in in batches:
            for doc_id, text in zip(docs_in.column(0).to_pylist(), docs_in.column(1).cast(pa.binary())):
                ids.append(doc_id)
                rows.append(_arrange(text.as_py() or b"", _draws(seed, doc_id), percent, suffix_first_percent))
                size += len(rows[-1][2])
                if size >= BATCH_BYTES:
                    yield batch(docs_in.schema.field(0).type)
                    ids, rows, size = [], [], 0
            if rows:
                yield batch(docs_in.schema.field(0).type)
                ids, rows, size = [], [], 0

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, units long, form string, text string, prefix_chars long, middle_chars long")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def restored(text: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    first, second, middle = (F.get(F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), F.lit(n)) for n in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(text))
