"""SentencePiece ids of whole texts, each with the bytes of the original text that it stands for.

A model first normalises a text: the longest prefix that its compiled character map knows is replaced, again and
again, and spaces become visible. Here every byte of the normalised text remembers where it came from, so that the
pieces, whose lengths are known, fall back onto byte spans of the original. The ``sentencepiece`` library merges the
normalised text with its own normalisation switched off, and decodes.

Pieces of many models never reach across the start of a word. Then the text is merged word by word, and a worker
remembers the words that it met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from recordweave.llm.byte_bpe import PieceCache, id_bytes

SPACE_MARK = "▁"
BATCH_TOKENS = 1 << 20

_words = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+").findall
_Piece = ModelProto.SentencePiece


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 keys, then the replacements, each ended by a zero byte.

    A unit of the trie holds the byte that leads to it, the distance to its children, and whether a key ends there.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]
        root = self._children(0) if size else 0
        self.first_bytes = {b for b in range(1, 256) if (root ^ b) < len(self.units) and self.units[root ^ b] & 0x800000FF == b}

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest key at ``start``."""
        node, found = self._children(0) if self.units else 0, None
        for end in range(start, len(text) if self.units else start):
            at = node ^ text[end]
            if at >= len(self.units) or self.units[at] & 0x800000FF != text[end]:
                break
            node = self._children(at)
            if self.units[at] & 0x100:
                found = end + 1, self.units[node] & 0x7FFFFFFF
        if not found:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


class SentenceEncoder:
    """Encodes and decodes whole texts with a model given as the content of its file."""

    def __init__(self, content: bytes) -> None:
        model = ModelProto.FromString(content)
        self.library = SentencePieceProcessor(model_proto=content)
        self.rules, self.suffix = model.normalizer_spec, model.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)

        fixed = sorted((p.piece.encode() for p in model.pieces if p.type == _Piece.USER_DEFINED), key=len, reverse=True)
        self.fixed = re.compile(b"|".join(map(re.escape, fixed)) or rb"(?!)").match
        starts = self.map.first_bytes | {piece[0] for piece in fixed}
        self.unchanged = re.compile(b"[^" + b"".join(re.escape(bytes([b])) for b in sorted(starts)) + b"]+" if starts else b"(?s:.+)").match

        self.bytes_of = [bytes([int(p.piece[3:-1], 16)]) if p.type == _Piece.BYTE else p.piece.encode() for p in model.pieces]
        self.widths = np.array([len(b) for b in self.bytes_of], np.int64)
        self.unknown = None if model.trainer_spec.byte_fallback else self.library.unk_id()
        # Merging by rank and the byte fallback look at nothing beyond a word; other models see the text whole.
        self.by_word = (model.trainer_spec.model_type == model.trainer_spec.BPE and self.unknown is None and not fixed
                        and not self.suffix and all(SPACE_MARK not in p.piece.lstrip(SPACE_MARK) for p in model.pieces))

        plain = ModelProto.FromString(content)
        rules = plain.normalizer_spec
        rules.ClearField("precompiled_charsmap")
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.merger = SentencePieceProcessor(model_proto=plain.SerializeToString())
        self.words = PieceCache(self.merger.encode, id_bytes)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text`` it came from."""
        parts, origins, at = [], [], 0
        while at < len(text):
            if same := self.unchanged(text, at) or self.fixed(text, at):
                end, new = same.end(), same.group()
            elif rule := self.map.longest(text, at):
                end, new = rule
            else:
                # One character: its first byte and the continuation bytes after it.
                end = at + 1
                while end < len(text) and text[end] & 0xC0 == 0x80:
                    end += 1
                new = text[at:end]
            parts.append(new)
            origins.append(np.arange(at, end) if new == text[at:end] else np.full(len(new), at))
            at = end
        out, origin = b"".join(parts), np.concatenate([*origins, [len(text)]]).astype(np.int64)
        if self.rules.remove_extra_whitespaces:
            space = np.frombuffer(out, np.uint8) == 0x20
            last = len(out.rstrip(b" "))
            keep = ~(space & np.concatenate([[True], space[:-1]]))[:len(out)] & (np.arange(len(out)) < last)
            out, origin = np.frombuffer(out, np.uint8)[keep].tobytes(), origin[np.append(keep, True)]
            origin[-1] = origin[-1] if last == len(keep) else len(text)
        if out and self.rules.add_dummy_prefix:
            at = len(out) if self.suffix else 0
            out, origin = out[:at] + b" " + out[at:], np.insert(origin, at, origin[at])
        if self.rules.escape_whitespaces:
            mark = SPACE_MARK.encode()
            repeats = np.where(np.frombuffer(out, np.uint8) == 0x20, len(mark), 1)
            out, origin = out.replace(b" ", mark), np.repeat(origin, np.append(repeats, 1))
        return out, origin

    def merge(self, normalised: str) -> np.ndarray:
        if self.by_word:
            return np.frombuffer(b"".join(map(self.words.__getitem__, _words(normalised))), np.uint32).astype(np.int32)
        return np.array(self.merger.encode(normalised), np.int32)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the first byte and the byte after the last of each one's part of ``text``."""
        normalised, origin = self.normalise(text)
        written = normalised.decode()
        ids = self.merge(written)
        widths = self.widths[ids]
        if self.unknown is not None and (ids == self.unknown).any():
            widths = np.array([len(piece.encode()) for piece in self.merger.encode(written, out_type=str)], np.int64)
        ends = np.cumsum(widths)
        return ids, origin[ends - widths], origin[ends]


@lru_cache(maxsize=2)
def sentence_encoder(content: bytes) -> SentenceEncoder:
    """One encoder per worker process and model."""
    return SentenceEncoder(content)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, ids, starts, ends, decoded``.

    ``model_path`` names a sentencepiece ``.model`` file, readable where the job is started. ``ids`` are those of the
    library, without begin and end. The n-th id stands for the bytes from ``starts[n]`` up to ``ends[n]`` of the UTF-8 text;
    an added leading space has no bytes of its own. ``decoded`` is the text that the library makes of the ids again. A null text counts as
    empty and has no ids. Repeated rows are encoded each for itself, and other columns are not read.
    """
    with open(model_path, "rb") as file:
        content = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentence_encoder(content)
        for docs_in in batches:
            doc_ids, texts, done = docs_in.column(0), docs_in.column(1).cast(pa.binary()), 0
            encoded, decoded, tokens = [], [], 0
            for row, text in enumerate(texts):
                encoded.append(encoder.encode(text.as_py() or b""))
                decoded.append(encoder.library.decode(encoded[-1][0].tolist()) if len(encoded[-1][0]) else "")
                tokens += len(encoded[-1][0])
                if tokens >= BATCH_TOKENS or row == len(texts) - 1:
                    yield pa.RecordBatch.from_arrays([doc_ids[done:row + 1], *map(_lists, zip(*encoded)), pa.array(decoded, pa.string())],
                                                     ["id", "ids", "starts", "ends", "decoded"])
                    encoded, decoded, tokens, done = [], [], 0, row + 1

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, ids array<int>, starts array<int>, ends array<int>, decoded string")
            .withColumnRenamed("id", id_col))
