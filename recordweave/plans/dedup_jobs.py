"""De-duplication runs and their linkage stages as jobs over the contact tables.

A full run publishes its result (see ``sources.snapshot``). Exports, pages and reports open the published result of the
tables as they are, and only start a run when there is none. Key-only jobs (one match field, linkage stages) skip the wide rows entirely.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.functions.headers import MATCH_FIELDS
from recordweave.operators.cleansing import cleanse
from recordweave.operators.components import connected_components as components
from recordweave.operators.indexing import dense_index
from recordweave.operators.linkage import INDEX, match_tokens as unpivot_tokens, star_edges as link_edges
from recordweave.operators.linkage import token_groups as group_tokens
from recordweave.plans.dedup import (ContactSource, LinkResult, attach, cluster_id_text, keys_only, link,
                                     number_rows)
from recordweave.plans.inputs import ContactTables
from recordweave.sources.snapshot import read_metadata, write_snapshot
from recordweave.sources.tables import LEADS, MASTER, ORDER_COLUMN

ALL_FIELDS = list(MATCH_FIELDS)
DEFAULT_FIELDS = ["email", "phone"]


@dataclass(frozen=True)
class Run:
    """A de-duplication whose result is published under a folder that its job and input tables decide."""

    job: str
    mode: str
    tables: tuple[str, ...]

    def folder(self, t: ContactTables) -> str:
        return t.published_folder(self.job, self.tables)

    def again(self, t: ContactTables) -> DataFrame:
        """Run over the tables as they are and publish the result in place of an earlier one."""
        sources = [ContactSource(t.table(name), ORDER_COLUMN[name]) for name in self.tables]
        result = link(sources, self.mode, DEFAULT_FIELDS, t.area_codes, t.free_domains)
        return write_snapshot(attach(result), self.folder(t), self.mode, *[s.rows.columns for s in sources])

    def published(self, t: ContactTables) -> dict:
        """The notice of the published result; runs only if the tables as they are have none."""
        about = read_metadata(t.spark, self.folder(t))
        if not about:
            self.again(t)
            about = read_metadata(t.spark, self.folder(t))
        return about

    def result(self, t: ContactTables) -> DataFrame:
        return t.spark.read.parquet(self.published(t)["rows"])


MASTER_RUN = Run("dedup_master_internal", "internal", (MASTER,))
CROSS_RUN = Run("dedup_cross_master_leads", "cross", (MASTER, LEADS))
BOTH_RUN = Run("dedup_internal_both", "internal", (MASTER, LEADS))
LEADS_RUN = Run("dedup_leads_internal", "internal", (LEADS,))


def dedup_master_internal(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate clusters inside the master list on e-mail and phone; all but the oldest are marked."""
    return MASTER_RUN.again(ContactTables(spark, folder))


def dedup_cross_master_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Leads that already exist in the master list are marked; master rows never are."""
    return CROSS_RUN.again(ContactTables(spark, folder))


def dedup_internal_both(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters across master and leads together, keeping the oldest row of each."""
    return BOTH_RUN.again(ContactTables(spark, folder))


def dedup_leads_internal(spark: SparkSession, folder: str) -> DataFrame:
    """Leads duplicating earlier leads (re-deliveries included), keeping the first landed."""
    return LEADS_RUN.again(ContactTables(spark, folder))


def _master_keys(t: ContactTables, fields: Sequence[str]) -> DataFrame:
    result = link([t.master_source()], "internal", fields, t.area_codes, t.free_domains)
    return result.keyed[0].select(F.col("_key").alias("row_no"), INDEX, "cluster_id", "is_duplicate")


def dedup_match_email(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows clustered on shared valid e-mail addresses."""
    return _master_keys(ContactTables(spark, folder), ["email"])


def dedup_match_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows clustered on shared valid phone numbers (a switchboard number makes a huge cluster)."""
    return _master_keys(ContactTables(spark, folder), ["phone"])


def dedup_match_website(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows clustered on shared website hosts."""
    return _master_keys(ContactTables(spark, folder), ["website"])


def dedup_match_company(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows clustered on shared cleansed company names."""
    return _master_keys(ContactTables(spark, folder), ["company"])


def dedup_match_name(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows clustered on shared name keys."""
    return _master_keys(ContactTables(spark, folder), ["name"])


def dedup_match_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows clustered on shared company domains, free mail hosts excluded."""
    return _master_keys(ContactTables(spark, folder), ["domain"])


def dedup_match_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows linked through any of the six match fields."""
    return _master_keys(ContactTables(spark, folder), ALL_FIELDS)


def cross_keys(t: ContactTables, fields: Sequence[str]) -> LinkResult:
    return link([t.master_source(), t.leads_source()], "cross", fields, t.area_codes, t.free_domains)


def dedup_cross_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Leads matching the master on any of the six fields, keys and marks only."""
    return keys_only(cross_keys(ContactTables(spark, folder), ALL_FIELDS))


def cross_source_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Members of components that span master and leads, with their marks."""
    keys = keys_only(cross_keys(ContactTables(spark, folder), DEFAULT_FIELDS))
    return keys.filter(F.col("cluster_id").isNotNull()).select(INDEX, "source_file", "cluster_id", "is_duplicate")


def master_tokens(t: ContactTables, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """``(original_row_index, field, token)`` for the master list."""
    indexed, _, _ = number_rows([t.master_source()], t.area_codes)
    return unpivot_tokens(indexed[0], fields, t.free_domains)


def unnumbered_master_tokens(t: ContactTables) -> DataFrame:
    """``(field, token)`` for the master list in one scan: counting tokens needs no row numbers."""
    source = t.master_source()
    cleansed = cleanse(source.rows, t.area_codes, source.field_mapping())
    return unpivot_tokens(cleansed, ALL_FIELDS, t.free_domains, index_col=source.order_by).drop(INDEX)


def match_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every master row's tokens for all six fields."""
    return master_tokens(ContactTables(spark, folder))


def token_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens held by two or more master rows, with group size and first row."""
    return group_tokens(master_tokens(ContactTables(spark, folder)))


def star_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges linking each row of a token group to the group's first row."""
    return link_edges(master_tokens(ContactTables(spark, folder)))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked master row with the smallest row index of its component."""
    return components(link_edges(master_tokens(ContactTables(spark, folder))))


def number_components(labels: DataFrame) -> DataFrame:
    """``(label, cluster_no, cluster_id, size)``: components numbered by their smallest row."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    numbers = dense_index(sizes.select("label"), ["label"], "cluster_no", start=1)
    return sizes.join(numbers, "label").select(
        "label", "cluster_no", cluster_id_text(F.col("cluster_no")).alias("cluster_id"), "size")


def cluster_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the six-field linkage numbered in order of their oldest row."""
    return number_components(components(link_edges(master_tokens(ContactTables(spark, folder)))))


def hot_tokens_top20(spark: SparkSession, folder: str) -> DataFrame:
    """Per field, the twenty tokens held by the most master rows (ties by token text).

    The per-field top-k runs as a window limit, which Spark applies inside each partition before the
    shuffle, so only twenty rows per field per partition move.
    """
    tokens = unnumbered_master_tokens(ContactTables(spark, folder))
    counts = tokens.groupBy("field", "token").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("field").orderBy(F.col("rows").desc(), F.col("token").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 20)
            .select("field", "rank", "token", "rows"))


def approx_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens per field (HyperLogLog++, about 1 % standard error)."""
    tokens = unnumbered_master_tokens(ContactTables(spark, folder))
    fields = spark.createDataFrame([(f,) for f in ALL_FIELDS], "field string")
    est = tokens.groupBy("field").agg(F.approx_count_distinct("token", rsd=0.01).cast("long").alias("approx_distinct"))
    return fields.join(F.broadcast(est), "field", "left").select(
        "field", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))
