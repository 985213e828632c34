"""Packing documents into training sequences of a fixed length with little padding.

Long documents fill whole sequences by themselves. What remains of every document is packed by minimum bin
slack: the longest remainder opens a sequence, and a subset-sum over the lengths still at hand finds the
combination that comes closest to filling it. The reachable sums are the bits of one integer, so adding a
length is a shift, and walking back over the stored steps tells how many pieces of each length to take. A
combination is used as often as the pieces at hand allow. When no combination fills a sequence, the longest piece left is cut.

Each task packs its own documents, so nothing is shuffled and a lost task is simply run again. A task keeps a
bounded number of remainders at hand and only its last sequence can stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.llm.byte_bpe import CUT, PieceCache, id_bytes, text_encoder

ID_BYTES = 4
# Remainders kept at hand in a task, and bytes of ids in one batch of results.
PIECES_AT_HAND = 5_000
BATCH_BYTES = 4 << 20

# A piece of a document: (document id, first token, ids, tokens of the document).
Piece = tuple[object, int, bytes, int]


def closest_fill(available: list[int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the longest piece among them.

    ``available[n]`` is the number of pieces of length n; at least one piece must be there.
    """
    longest = max(n for n, count in enumerate(available) if count)
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in range(min(longest, room), 0, -1):
        left = min(available[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not reached >> room & 1:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & within
            left -= take
            take *= 2
        if reached >> room & 1:
            break
    total, use = reached.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            use[length] = use.get(length, 0) + take
            total -= length * take
    return use


class Packer:
    """Collects pieces and hands out filled sequences as ``(sequence id, offset, piece)``."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.next = capacity, first_sequence
        self.pieces: list[list[Piece]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def sequence(self, pieces: list[Piece]) -> Iterator[tuple[int, int, Piece]]:
        offset = 0
        for piece in pieces:
            yield self.next, offset, piece
            offset += len(piece[2]) // ID_BYTES
        self.next += 1

    def add(self, piece: Piece) -> None:
        self.pieces[len(piece[2]) // ID_BYTES].append(piece)
        self.count += 1

    def fill(self, keep: int = 0) -> Iterator[tuple[int, int, Piece]]:
        """Sequences from the pieces at hand until at most ``keep`` pieces are left."""
        while self.count > keep:
            available = [len(p) for p in self.pieces]
            use = closest_fill(available, self.capacity)
            gap = self.capacity - sum(n * k for n, k in use.items())
            for _ in range(1 if gap else min(available[n] // k for n, k in use.items())):
                chosen = [self.pieces[n].pop() for n, k in use.items() for _ in range(k)]
                self.count -= len(chosen)
                # Whatever is left is longer than the gap, or it would have been chosen.
                if gap and self.count:
                    chosen.append(self.cut(gap))
                yield from self.sequence(chosen)

    def cut(self, length: int) -> Piece:
        """The first ``length`` ids of the longest piece at hand; the rest stays."""
        doc_id, start, ids, tokens = next(p for p in reversed(self.pieces) if p).pop()
        self.count -= 1
        self.add((doc_id, start + length, ids[length * ID_BYTES:], tokens))
        return doc_id, start, ids[:length * ID_BYTES], tokens


def _pack(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)

        cache, end = PieceCache(encoder.after_space, id_bytes), id_bytes([end_id])
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        window = capacity * ID_BYTES
        id_type = None

        def packed(text: str, doc_id: object) -> Iterator[tuple[int, int, Piece]]:
            if encoder.in_pieces(text):
                first, *rest = CUT(text)
                ids = b"".join([id_bytes(encoder.merges.encode_ordinary(first)), *map(cache.__getitem__, rest), end])
            else:
                ids = id_bytes(encoder.whole(text)) + end
            tokens = len(ids) // ID_BYTES
            whole = len(ids) - len(ids) % window
            for at in range(0, whole, window):
                yield from packer.sequence([(doc_id, at // ID_BYTES, ids[at:at + window], tokens)])
            if whole < len(ids):
                packer.add((doc_id, whole // ID_BYTES, ids[whole:], tokens))
            if packer.count >= PIECES_AT_HAND:
                yield from packer.fill(keep=PIECES_AT_HAND // 2)

        def batch_of(rows: list[tuple[int, int, Piece]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([p[0] for _, _, p in rows], id_type),
                pa.array([p[1] for _, _, p in rows], pa.int64()),
                pa.array([len(p[2]) // ID_BYTES for _, _, p in rows], pa.int64()),
                pa.array([p[2] for _, _, p in rows], pa.binary()),
                pa.array([p[3] for _, _, p in rows], pa.int64()),
                pa.array([s for s, _, _ in rows], pa.int64()),
                pa.array([o for _, o, _ in rows], pa.int64())],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def all_rows() -> Iterator[tuple[int, int, Piece]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    yield from packed(text.as_py() or "", doc_id.as_py())
            yield from packer.fill()

        rows, size = [], 0
        for row in all_rows():
            rows.append(row)
            size += len(row[2][2])
            if size >= BATCH_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its token ids (from a ``.json`` tokenizer file readable where the job is started) and then
    ``end_id``; a null text is empty, so it still has its end. ``start`` is the piece's place in the document,
    ``offset`` its place in the sequence, ``ids`` its ids as little-endian unsigned 32-bit numbers. Every id is
    in exactly one piece and no sequence is longer than ``capacity``. Repeated rows are packed each for itself,
    with the same document id. Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_pack(tokenizer, capacity, end_id),
                        f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
