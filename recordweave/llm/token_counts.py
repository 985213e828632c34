"""Token counts of whole texts without shuffling a single piece of text.

Two tiers answer how many tokens a piece has. The first is a table of frequent pieces, taken from a small sample of
texts and broadcast to every worker; the second is the worker's own cache of pieces that it met and encoded. Counts are
exact whatever the tables hold: a piece in neither is encoded on the spot.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.llm.byte_bpe import CACHED_LENGTH, CUT, PieceCache, text_encoder

# The first tier is filled from this many texts of at most this many characters. It decides speed only.
SAMPLED_TEXTS = 2_000
SAMPLED_LENGTH = 10_000


def frequent_pieces(docs: DataFrame, text_col: str, tokenizer: str) -> dict[str, int]:
    """Tokens of the pieces that some of the texts use more than once."""
    sample = docs.select(F.col(text_col)).filter(F.length(text_col) <= SAMPLED_LENGTH).limit(SAMPLED_TEXTS).toArrow()
    counts = Counter(piece for text in sample.column(0) for piece in CUT(text.as_py())[1:])
    lengths = PieceCache(text_encoder(tokenizer).after_space, len)
    return {piece: lengths[piece] for piece, n in counts.items() if n > 1 and len(piece) <= CACHED_LENGTH}


@lru_cache(maxsize=1)
def _worker_cache(tokenizer: str, table_id: int, table) -> PieceCache:
    return PieceCache(text_encoder(tokenizer).after_space, len, table.value)


def _count_by_pieces(tokenizer: str, table_id: int, table):
    def count(texts: pa.Array) -> pa.Array:
        encoder, lengths = text_encoder(tokenizer), _worker_cache(tokenizer, table_id, table)

        def tokens(text: str) -> int:
            if not encoder.in_pieces(text):
                return len(encoder.whole(text))
            first, *rest = CUT(text)
            return len(encoder.merges.encode_ordinary(first)) + sum(map(lengths.__getitem__, rest))

        return pa.array([tokens(text.as_py() or "") for text in texts], pa.int64())
    return count


@lru_cache(maxsize=1)
def _sentence_model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def _count_by_sentences(content: bytes):
    def count(texts: pa.Array) -> pa.Array:
        model = _sentence_model(content)
        return pa.array([len(model.encode(text.as_py() or "", num_threads=1)) for text in texts], pa.int64())
    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """One row per document: ``id_col, n_bytes, n_tokens, over_limit``.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a ``.model`` file of sentencepiece,
    readable where the job is started. Counts are those of the library without begin, end or padding tokens and
    without truncation; an added token's string inside a text counts as that token. A null text counts as empty.
    Repeated rows are counted each for itself and other columns are not read.
    """
    if tokenizer_path.endswith(".model"):
        with open(tokenizer_path, "rb") as file:
            count = _count_by_sentences(file.read())
    else:
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer = file.read()
        by_piece = text_encoder(tokenizer).merges is not None
        table = docs.sparkSession.sparkContext.broadcast(
            frequent_pieces(docs, text_col, tokenizer) if by_piece else {})
        count = _count_by_pieces(tokenizer, id(table), table)
    n_tokens = F.arrow_udf(count, "long")
    return (docs.select(F.col(id_col), F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes"),
                        n_tokens(F.col(text_col)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
