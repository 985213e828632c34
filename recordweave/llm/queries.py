"""The corpus operators as jobs over one folder of tables: ``(spark, folder) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source) and ``pages`` (page_id, url, html). Token jobs read
the tokenizer file from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.functions.cleanse import clean_website
from recordweave.llm import (boilerplate_lines, class_model, exact_copies, fill_in_middle, licence_scan, mixing, near_copies,
                             packing, perplexity_filter, sentence_pieces, sharding, token_alignment, token_counts)
from recordweave.session import cut_lineage
from recordweave.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SENTENCE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return exact_copies.mark_copies(documents(spark, folder))


def page_text_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the lines that its host repeats on many pages."""
    # The text is read twice, once to count lines and once to clean it, but the HTML is only taken apart once.
    pages = cut_lineage(read_table(spark, folder, "pages").select(
        "page_id", clean_website("url").alias("host"), boilerplate_lines.html_lines(F.col("html")).alias("text")))
    return boilerplate_lines.drop_boilerplate(pages, "host", dropped_col="lines_dropped")


def licences_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return licence_scan.scan_licences(documents(spark, folder))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document (four-word shingles, up to four differing bits)."""
    marks = near_copies.mark_near_copies(documents(spark, folder), shingle=4, radius=4)
    return marks.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_path(), capacity=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokens_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one training sequence."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_path(), limit=1024)


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a class bigram model that has not seen one document in seven."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = class_model.fit(docs.filter(~held_out))
    return class_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    return perplexity_filter.judge_quality(documents(spark, folder), keep=["doc_id"]).select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "perplexity")


def alternating_weights(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Weights 3, 1, 2 and again for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place - 1) % 3 + 1).alias("weight"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus."""
    docs = documents(spark, folder)
    # Between documents of a source, longer ones have better odds of being taken once more.
    mixed = mixing.mix_sources(docs, alternating_weights(docs), growth=1.5, preference=F.log2(F.octet_length("text") + 2))
    return mixed.select("doc_id", mixing.word_count(F.col("text")).alias("size"), "source_size", "target", "copies").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in eight shards with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, 8, carry=["size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def texts_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged to train filling in a middle, with digests of the result and of the text rebuilt from it."""
    moved = fill_in_middle.rearrange(documents(spark, folder))
    return moved.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its pairs of tokens are in the corpus."""
    aligned = token_alignment.align_tokens(documents(spark, folder), tokenizer_path(), tokenizer_path(SENTENCE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's sentencepiece ids, and a digest of the text they decode to."""
    encoded = sentence_pieces.encode_documents(documents(spark, folder), tokenizer_path(SENTENCE_MODEL))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
