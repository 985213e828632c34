"""Which tokens of one tokenizer stand for which tokens of another, text by text and over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends, the text falls into groups that can be compared. Groups
are found by pointer jumping: every token points to the overlapping token that reaches farthest right, and following
the pointer's pointer again and again, for all tokens of a text at once, brings each to the last token of its group
in a number of steps that grows with the logarithm of the longest group.

Counting how often two ids overlap anywhere tells which id of one vocabulary is the best stand-in for an id of the other.
The pairs of a corpus are counted by one aggregation. To hand the counts back to the texts, a fixed number of frequent pairs
goes to every worker, and only the links of rare pairs are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordweave.llm.byte_bpe import CUT, PieceCache, id_bytes, text_encoder
from recordweave.llm.sentence_pieces import SPACE_MARK, sentence_encoder
from recordweave.session import cut_lineage

# Pairs whose counts are broadcast, a link, a number and a mark each. It decides speed only.
FREQUENT_PAIRS = 250_000
BATCH_TOKENS = 1 << 17

_LOW = (1 << 32) - 1


def last_overlaps(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """For each token, the token of the other tokenizer that holds its last byte."""
    return np.searchsorted(other_ends, ends)


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group that every token is in, from 0 in text order, for both tokenizers.

    ``ends_a`` and ``ends_b`` are the byte offsets at which the tokens end; the last ones are equal.
    """
    size = len(ends_a)
    reach_a, reach_b = last_overlaps(ends_a, ends_b), last_overlaps(ends_b, ends_a)
    # Of two tokens that end together the first tokenizer's is the last of the group and points to itself.
    to_right = ends_b[reach_a] > ends_a
    pointer = np.concatenate([np.where(to_right, reach_a + size, np.arange(size)), reach_b])
    while not np.array_equal(farther := pointer[pointer], pointer):
        pointer = farther
    number = np.cumsum(pointer[:size] == np.arange(size)) - 1
    group = number[pointer]
    return group[:size], group[size:]


def links_between(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` of all pairs of tokens that share a byte."""
    starts_a = np.concatenate([[0], ends_a[:-1]])
    first = np.searchsorted(ends_b, starts_a, side="right")
    count = last_overlaps(ends_a, ends_b) - first + 1
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(count) - count), count)


class Aligner:
    """Aligns single texts; one per worker process."""

    def __init__(self, byte_level: str, sentence: bytes) -> None:
        self.a, self.b = text_encoder(byte_level), sentence_encoder(sentence)
        self.pieces = PieceCache(self.a.after_space, id_bytes)
        self.bytes_a, self.mark = self.a.bytes_of, SPACE_MARK.encode()
        self.bytes_b = [token.replace(self.mark, b" ") for token in self.b.bytes_of]
        self.widths_a, self.widths_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Decimal ids with the sign that follows: the next token of the group, the other tokenizer's part, the next group.
        self.written = [f"{i}{sign}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for sign in ",|;"]

    def ids_a(self, text: str) -> np.ndarray:
        if not self.a.in_pieces(text, added_as_text=True):
            return np.array(self.a.whole(text, added_as_text=True), np.int64)
        first, *rest = CUT(text)
        ids = b"".join([id_bytes(self.a.merges.encode_ordinary(first)), *map(self.pieces.__getitem__, rest)])
        return np.frombuffer(ids, np.uint32).astype(np.int64)

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, unless one of them changes the text."""
        spaced = b" " + text.encode()
        normalised = self.b.normalise(spaced[1:])[0]
        if normalised.replace(self.mark, b" ") != spaced:
            return None
        ids_a, ids_b = self.ids_a(" " + text), self.b.merge(normalised.decode()).astype(np.int64)
        # Merging bytes loses nothing, but tokenizers without a token for every byte can.
        lossy = (self.a.merges is None, self.bytes_a, ids_a), (self.b.unknown is not None, self.bytes_b, ids_b)
        if any(check and b"".join(map(tokens.__getitem__, ids.tolist())) != spaced for check, tokens, ids in lossy):
            return None
        return ids_a, ids_b

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """``(tokens of a, tokens of b, groups, groups as text, links)``."""
        ids = text and self.ids(text)
        if not ids:
            return 0, 0, 0, "", np.array([], np.int64)
        ids_a, ids_b = ids
        ends_a, ends_b = np.cumsum(self.widths_a[ids_a]), np.cumsum(self.widths_b[ids_b])
        group_a, group_b = groups_of(ends_a, ends_b)
        part = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(part, kind="stable")
        # From one token to the next the part stays, or changes from a to b, or to the next group's a.
        part = part[order]
        sign = np.where(part[1:] == part[:-1], 0, 1 + part[:-1] % 2)
        written = np.concatenate([ids_a, ids_b])[order] * 3 + np.append(sign, 0)
        a, b = links_between(ends_a, ends_b)
        return (len(ids_a), len(ids_b), int(group_a[-1]) + 1, "".join(map(self.written.__getitem__, written.tolist()))[:-1],
                ids_a[a] << 32 | ids_b[b])


@lru_cache(maxsize=1)
def _aligner(byte_level: str, sentence: bytes) -> Aligner:
    return Aligner(byte_level, sentence)


def align_tokens(docs: DataFrame, byte_level_path: str, sentence_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_a, n_b, n_groups, groups, links``.

    Tokenizer a is a byte-level BPE ``.json`` file and gets the text with a space before it, b is a sentencepiece
    ``.model`` file that adds the space itself. Both files are readable where the job is started. The strings of special tokens are plain text.
    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``, and ``links`` has one entry for every two tokens that
    share a byte: a's id in the upper and b's in the lower 32 bits. A text that is null or empty, or that a tokenizer doesn't
    give back byte for byte, has no tokens. Repeated rows are aligned each for itself, and other columns are not read.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(sentence_path, "rb") as file:
        sentence = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, sentence)
        for docs_in in batches:
            rows, tokens, done = [], 0, 0
            for row, text in enumerate(docs_in.column(1)):
                rows.append(aligner.align(text.as_py() or ""))
                tokens += rows[-1][0]
                if tokens >= BATCH_TOKENS or row == len(docs_in) - 1:
                    n_a, n_b, n_groups, groups, links = zip(*rows)
                    links = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, links)]), pa.int32()), pa.array(np.concatenate(links)))
                    yield pa.RecordBatch.from_arrays(
                        [docs_in.column(0)[done:row + 1], *[pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)], pa.array(groups, pa.string()), links],
                        ["id", "n_a", "n_b", "n_groups", "groups", "links"])
                    rows, tokens, done = [], 0, row + 1

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, n_a long, n_b long, n_groups long, groups string, links array<long>")
            .withColumnRenamed("id", id_col))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: how often two ids are linked in the corpus, and whether no other id is linked to b's id more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    # The pairs of one id of b, of which there are at most as many as a has ids.
    same_b = Window.partitionBy(F.col("link").bitwiseAND(F.lit(_LOW)))
    return counts.select("link", "n", (F.col("n") == F.max("n").over(same_b)).alias("best"))


def score_links(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` without ``links``, with ``n_links``, ``n_best`` (links whose pair is the best of b's id) and ``count_sum``.

    ``aligned`` is a result of ``align_tokens``; it is written once, because it is read for counting and for scoring.
    """
    kept = [c for c in aligned.columns if c != "links"]
    aligned = cut_lineage(aligned.withColumn("_row", F.monotonically_increasing_id()))
    pairs = cut_lineage(count_pairs(aligned))
    top = F.broadcast(cut_lineage(pairs.orderBy(F.desc("n"), "link").limit(frequent_pairs)))
    links = aligned.select("_row", F.explode("links").alias("link"))
    # Both sides are summed up within a task before anything moves, so a text costs one row in the shuffle.
    sums = (links.join(top, "link").unionByName(links.join(top, "link", "left_anti").join(pairs, "link"))
            .groupBy("_row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")))
    texts = aligned.select("_row", *kept, F.size("links").cast("long").alias("n_links"))
    return texts.join(sums, "_row", "left").select(*kept, "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])
