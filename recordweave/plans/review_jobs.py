"""Jobs that help a reviewer before duplicates are removed: what a field finds, what looks wrong, what a merge gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.operators.components import connected_components
from recordweave.operators.linkage import INDEX, match_tokens, token_groups, token_links
from recordweave.operators.resolve import row_state, value_status
from recordweave.plans.dedup import narrow_result, number_rows
from recordweave.plans.dedup_jobs import ALL_FIELDS, CROSS_RUN, DEFAULT_FIELDS, MASTER_RUN, cross_keys
from recordweave.plans.inputs import ContactTables
from recordweave.session import cut_lineage, join_path


def dedup_cross_website_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Leads whose company is already in the master list, by website and company domain."""
    result = cross_keys(ContactTables(spark, folder), ["website", "domain"])
    return narrow_result(result).select("source_file", INDEX, "clean_website", "domain_token", "cluster_id", "is_duplicate")


def review_grid_cross(spark: SparkSession, folder: str) -> DataFrame:
    """The review view of leads against the master list, each table's raw values in its own columns."""
    rows = CROSS_RUN.result(ContactTables(spark, folder))
    # A row has raw values of its own table only.
    phone_status, email_status = value_status(F.coalesce("phone", "mobile_phone"), F.coalesce("email", "email_address"))
    return rows.select(
        INDEX, "source_file", "cluster_id", row_state(rows).alias("state"),
        "phone", "mobile_phone", "clean_phone", phone_status.alias("phone_status"),
        "email", "email_address", "clean_email", email_status.alias("email_status"),
        "website", "website_url", "clean_website", "company", "organization", "clean_company")


def match_field_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each match field finds alone, and what it adds to a run on e-mail and phone.

    A field's clusters alone are its token groups, as a row has one token of a field. The default run is solved once, and
    runs with one more field start from its clusters.
    """
    t = ContactTables(spark, folder)
    numbered, _, _ = number_rows([t.master_source()], t.area_codes)
    tokens = cut_lineage(match_tokens(numbered[0], ALL_FIELDS, t.free_domains))
    alone = token_groups(tokens).groupBy("field").agg(
        F.count(F.lit(1)).alias("alone_clusters"), F.sum(F.col("rows") - 1).alias("alone_duplicates"))
    default = connected_components(token_links(tokens.filter(F.col("field").isin(DEFAULT_FIELDS))))
    known = default.select(F.col(INDEX).alias("src"), F.col("label").alias("dst")).filter("src != dst")

    def totals(labels: DataFrame, fields: list[str]) -> DataFrame:
        sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
        return sizes.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("together"), F.coalesce(F.max("rows"), F.lit(0)).alias(
            "largest_cluster")).select(F.explode(F.array(*map(F.lit, fields))).alias("field"), "*")

    together = totals(default, DEFAULT_FIELDS)
    for name in ALL_FIELDS:
        if name not in DEFAULT_FIELDS:
            links = token_links(tokens.filter(F.col("field") == name)).unionByName(known)
            together = together.unionByName(totals(connected_components(links), [name]))
    # One row per match field.
    by_default = F.max(F.when(F.col("field") == DEFAULT_FIELDS[0], F.col("together"))).over(Window.partitionBy())
    return together.join(alone, "field", "left").select(
        "field", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("alone_clusters", "alone_duplicates")],
        (F.col("together") - by_default).alias("added_duplicates"), "largest_cluster")


def merge_clusters(rows: DataFrame) -> DataFrame:
    """One record per cluster or unclustered row of a run, gaps filled from the cluster's first usable values."""
    usable = {"phone": F.col("is_valid_phone"), "email": F.col("is_valid_email"),
              "website": F.col("clean_website") != "", "company": F.col("clean_company") != ""}
    # The kept row is the cluster's first, so the cluster's values meet it on the unique row index.
    found = rows.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.min(INDEX).alias(INDEX), F.count(F.lit(1)).alias("cluster_rows"),
        *[F.min(F.when(ok, F.struct(F.col(INDEX).alias("at"), F.col(c).alias("value")))).alias(f"first_{c}")
          for c, ok in usable.items()]).drop("cluster_id")
    kept = rows.filter(~F.col("is_duplicate")).join(found, INDEX, "left")
    taken = {c: ~F.coalesce(ok, F.lit(False)) & F.col(f"first_{c}").isNotNull() for c, ok in usable.items()}
    return kept.select(
        "row_no", "first_name", "last_name",
        *[F.when(taken[c], F.col(f"first_{c}.value")).otherwise(F.col(c)).alias(c) for c in usable],
        F.coalesce("cluster_rows", F.lit(1)).cast("long").alias("merged_rows"),
        F.filter(F.array(*[F.when(taken[c], F.lit(c)) for c in usable]), lambda c: c.isNotNull()).alias("filled"))


def master_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """The master list with each duplicate cluster merged into one record, written as a table of its own."""
    t = ContactTables(spark, folder)
    target = join_path(t.run_folder("master_golden_records"), "master")
    merge_clusters(MASTER_RUN.result(t)).write.parquet(target)
    return spark.read.parquet(target)


def mixed_clusters(rows: DataFrame) -> DataFrame:
    """Clusters that hold more than one name, with the value that most of their rows share."""
    clustered = rows.filter(F.col("cluster_id").isNotNull())
    names = clustered.groupBy("cluster_id", F.coalesce("clean_name", F.lit("")).alias("name")).agg(
        F.min(INDEX).alias("first"), F.count(F.lit(1)).alias("rows"))
    named = F.col("name") != ""
    people = names.groupBy("cluster_id").agg(
        F.sum("rows").alias("size"), F.count(F.when(named, 1)).alias("names"),
        F.coalesce(F.sum(F.when(named, F.col("rows"))), F.lit(0)).alias("named_rows"),
        F.min(F.struct("first", "name", "rows")).alias("kept")).filter("names >= 2")
    same_name = F.when(F.col("kept.name") != "", F.col("kept.rows")).otherwise(0)
    values = match_tokens(clustered, ["email", "phone"]).join(clustered.select(INDEX, "cluster_id"), INDEX)
    widest = (values.groupBy("cluster_id", "field", "token").agg(F.count(F.lit(1)).alias("rows"))
              .groupBy("cluster_id").agg(F.min(F.struct((-F.col("rows")).alias("minus"), "field", "token")).alias("most")))
    return people.join(widest, "cluster_id").select(
        "cluster_id", "size", "names", (F.col("named_rows") - same_name).alias("at_risk"),
        F.col("most.field").alias("widest_field"), F.col("most.token").alias("widest_token"),
        (-F.col("most.minus")).alias("widest_rows"))


def false_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the default run that join different people through a shared phone or mailbox."""
    return mixed_clusters(MASTER_RUN.result(ContactTables(spark, folder)))
