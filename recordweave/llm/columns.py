"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# A word is a run of characters other than ASCII white space; bytes.split() cuts the same way.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 bytes, null as empty; one text at a time is copied out of the Arrow batch."""
    for text in texts.cast(pa.binary()):
        yield text.as_py() or b""
