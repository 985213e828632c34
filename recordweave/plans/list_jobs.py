"""Jobs on contact lists as a whole: what they share, who may be written to, which companies and people are in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.cleanse import clean_email, is_valid_email
from recordweave.operators.components import connected_components
from recordweave.operators.linkage import INDEX, match_tokens, token_links
from recordweave.operators.skew import join_per_key
from recordweave.plans.dedup import number_rows
from recordweave.plans.dedup_jobs import BOTH_RUN, MASTER_RUN
from recordweave.plans.inputs import ContactTables
from recordweave.plans.intake_jobs import first_deliveries
from recordweave.session import cut_lineage, join_path


def shared_contacts(rows: DataFrame) -> DataFrame:
    """How many contacts every two lists share, from ``rows(cluster_id, list)``.

    Rows are first counted per contact and list, so a contact costs as much as it has lists, not rows.
    """
    held = rows.groupBy("cluster_id", "list").agg(F.count(F.lit(1)).alias("rows"))
    lists = F.array_sort(F.collect_list(F.struct("list", "rows")))
    contacts = held.groupBy("cluster_id").agg(lists.alias("lists")).filter(F.size("lists") > 1)
    return (contacts.select("lists", F.posexplode("lists").alias("at", "a"))
            .select("a", F.explode(F.slice("lists", F.col("at") + 2, F.size("lists"))).alias("b"))
            .groupBy(F.col("a.list").alias("list_a"), F.col("b.list").alias("list_b"))
            .agg(F.count(F.lit(1)).alias("shared_contacts"), F.sum("a.rows").alias("rows_a"), F.sum("b.rows").alias("rows_b")))


def list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many contacts the master list and every campaign's leads share with each other."""
    of = F.when(F.col("source_file") == "File 1", "crm_master").otherwise(F.concat(F.lit("campaign:"), F.coalesce("campaign", F.lit(""))))
    clustered = BOTH_RUN.result(ContactTables(spark, folder)).filter("cluster_id is not null")
    return shared_contacts(clustered.select("cluster_id", of.alias("list")))


def mailing_consent_list(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the owner of each e-mail address last agreed to marketing mail; yes and no are also written as two lists.

    The last submission that answers the question decides. Submissions delivered again don't renew an answer.
    """
    t = ContactTables(spark, folder)
    answer = F.when(F.col("consent").isNotNull(), F.struct("received_at", "ingest_seq", "consent"))
    leads = first_deliveries(t.leads).select(clean_email("email_address").alias("clean_email"), answer.alias("answer"), F.lit(1).alias("lead"))
    master = t.master.select(clean_email("email").alias("clean_email"), F.lit(0).alias("lead"))
    addresses = cut_lineage(
        leads.unionByName(master, allowMissingColumns=True).filter(is_valid_email("clean_email")).groupBy("clean_email")
        .agg(F.max("answer").alias("answer"), F.sum("lead").alias("submissions"), F.sum(1 - F.col("lead")).alias("master_rows"))
        .select("clean_email", "answer.consent", F.col("answer.received_at").alias("decided_at"), "submissions", "master_rows"))
    target = t.run_folder("mailing_consent_list")
    addresses.filter("consent").select("clean_email", "decided_at").write.parquet(join_path(target, "mailing_list"))
    addresses.filter("not consent").select("clean_email", "decided_at").write.parquet(join_path(target, "declined"))
    return addresses


def company_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One record per company behind the contacts of both tables, however its name and website are written.

    Contacts that share a company name or a website belong to one company. The directory is written, and beside it the
    company of every contact row.
    """
    t = ContactTables(spark, folder)
    master, leads = number_rows([t.master_source(), t.leads_source()], t.area_codes)[0]
    rows = master.withColumn("lead", F.lit(0)).unionByName(leads.withColumn("lead", F.lit(1)))
    # A doubled scheme leaves 'https:' as the website, which names no company.
    tokens = cut_lineage(match_tokens(rows, ["company", "website"]).filter("field = 'company' or contains(token, '.')"))
    labels = connected_components(token_links(tokens))
    members = cut_lineage(tokens.select(INDEX).distinct().join(labels, INDEX, "left")
                          .select(INDEX, F.coalesce("label", INDEX).alias("company_index")))

    people = rows.select(INDEX, F.lit("name").alias("field"), F.col("clean_name").alias("token"), "lead")
    facts = tokens.withColumn("lead", F.lit(0)).unionByName(people).join(members, INDEX)
    # A value that most rows of a company share is summed up before it moves.
    values = facts.groupBy("company_index", "field", "token").agg(F.count(F.lit(1)).alias("rows"), F.sum("lead").alias("leads"))

    def of(field: str, value: F.Column) -> F.Column:
        return F.when(F.col("field") == field, value)

    usual = F.struct((-F.col("rows")).alias("minus"), "token")
    named = F.when(F.col("token") != "", 1)
    directory = values.groupBy("company_index").agg(
        F.min(of("company", usual))["token"].alias("company"), F.min(of("website", usual))["token"].alias("website"),
        F.count(of("company", F.lit(1))).alias("spellings"), F.count(of("name", named)).alias("people"),
        F.sum(of("name", F.col("rows") - F.col("leads"))).alias("master_rows"), F.sum(of("name", F.col("leads"))).alias("lead_rows"))
    target = t.run_folder("company_directory")
    members.write.parquet(join_path(target, "contacts"))
    directory.write.parquet(join_path(target, "companies"))
    return spark.read.parquet(join_path(target, "companies"))


def keep_every_person(rows: DataFrame) -> DataFrame:
    """``row_no, cluster_id, kept_row_no, restored`` for the rows of a run: one row stays per name in a cluster.

    Rows without a name are nobody of their own; the cluster's first row stands for them.
    """
    clustered = rows.filter("cluster_id is not null")
    first = F.min(F.struct(INDEX, "row_no"))["row_no"].alias("kept")
    people = clustered.filter("clean_name <> ''").groupBy("cluster_id", "clean_name").agg(first)
    nameless = clustered.groupBy("cluster_id").agg(first).withColumn("clean_name", F.lit(""))
    found = join_per_key(clustered.select("row_no", "cluster_id", "clean_name", "is_duplicate"), people.unionByName(nameless), ["cluster_id", "clean_name"])
    alone = rows.filter("cluster_id is null").select("row_no", "cluster_id", F.col("row_no").alias("kept_row_no"), F.lit(False).alias("restored"))
    return alone.unionByName(found.select("row_no", "cluster_id", F.col("kept").alias("kept_row_no"),
                                          (F.col("is_duplicate") & (F.col("kept") == F.col("row_no"))).alias("restored")))


def dedup_keep_every_person(spark: SparkSession, folder: str) -> DataFrame:
    """The default run without losing people who share a phone number or mailbox; kept and removed rows are written apart."""
    t = ContactTables(spark, folder)
    decided = cut_lineage(keep_every_person(MASTER_RUN.result(t)))
    target, stays = t.run_folder("dedup_keep_every_person"), F.col("row_no") == F.col("kept_row_no")
    t.master.join(decided.filter(stays), "row_no", "left_semi").write.parquet(join_path(target, "clean"))
    t.master.join(decided.filter(~stays).select("row_no", "kept_row_no"), "row_no").write.parquet(join_path(target, "removed"))
    return decided
