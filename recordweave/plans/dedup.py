"""The de-duplication run: cleanse, number, link, cluster and mark one or two contact tables.

Plan shape, with the shuffles it needs:

1. Cleansing is one projection over each source (no shuffle).
2. Each source's order column and the few columns that make tokens are numbered densely in file
   order (a sort of narrow rows, checkpointed).
3. Tokens are unpivoted in one pass and linked: each task links the rows that it holds, and one row per token and task
   meets those of other tasks.
4. Connected components by large-star/small-star rounds, each checkpointed.
5. Components are numbered by their smallest row (again a sorted, checkpointed narrow table) and
   the numbers are joined back to member rows, each cluster spread over many tasks.
6. The wide source rows are sorted once by the order column, and their numbers, flags and marks meet them there. Cleansed
   texts are derived again from the raw values next to them, which costs less than moving them.

Only step 6 moves wide rows; free-text columns such as notes are read in that pass alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordweave.functions import cleanse as C
from recordweave.functions.headers import MATCH_FIELDS, MODES, map_columns
from recordweave.operators.cleansing import CLUSTER_COLUMNS, DERIVED_COLUMNS, HELPER_COLUMNS, cleanse, cleansed_texts
from recordweave.operators.components import connected_components
from recordweave.operators.indexing import dense_index, dense_index_with_total
from recordweave.operators.linkage import INDEX, match_tokens, star_edges, token_links
from recordweave.operators.skew import join_per_key
from recordweave.session import cut_lineage
from recordweave.sources.snapshot import ROWS_PER_FILE

SOURCE_LABELS = ("File 1", "File 2")
FLAGS = ("is_valid_phone_length", "is_valid_area_code", "is_valid_phone", "is_valid_email", "is_altered_phone")


@dataclass(frozen=True)
class ContactSource:
    """One contact table, the column that gives its row order, and an optional header mapping."""

    rows: DataFrame
    order_by: str
    mapping: dict[str, str] | None = None

    def field_mapping(self) -> dict[str, str]:
        return map_columns(self.rows.columns) if self.mapping is None else self.mapping


@dataclass
class LinkResult:
    """Narrow per-row outcome of a run: ``keyed[i]`` holds source i's order key (``_key``), row index,
    cleansed columns and flags, and cluster marks. ``numbered[i]`` is the same without the marks, which are in ``marks``
    for clustered rows only."""

    keyed: list[DataFrame]
    numbered: list[DataFrame]
    marks: DataFrame
    sources: list[ContactSource]
    offsets: list[int]
    mode: str
    total_rows: int = 0


def cluster_id_text(cluster_no: F.Column) -> F.Column:
    """'CLUST_' and the number padded to at least five digits; longer numbers are not cut."""
    return F.format_string("CLUST_%05d", cluster_no)


def contact_columns(mapping: dict[str, str]) -> list[str]:
    """The raw headers the cleansing step reads, once each."""
    cols: list[str] = []
    for fld in ("phone", "email", "website", "company", "first_name", "last_name", "name"):
        name = mapping.get(fld)
        if name and name not in cols:
            cols.append(name)
    return cols


def number_rows(sources: Sequence[ContactSource], area_codes: Iterable[str],
                start: int = 0) -> tuple[list[DataFrame], list[int], int]:
    """Dense ``original_row_index`` over all sources (source 1 in its order, then source 2) with the
    cleansed columns and flags of every row.

    Only the order column and the mapped contact columns are sorted; cleansing runs after the sort,
    spread over its range partitions, and the result is written once as a narrow table
    ``(_key, derived columns..., is_altered_phone, original_row_index)``.
    """
    codes = sorted(set(area_codes))

    def number_one(src: ContactSource) -> tuple[DataFrame, int]:
        mapping = src.field_mapping()
        raw = contact_columns(mapping)
        narrow = src.rows.select(F.col(src.order_by).alias("_key"), *[c for c in raw if c != "_key"])

        def derive(df: DataFrame) -> DataFrame:
            out = cleanse(df, codes, mapping, with_altered_flag=True)
            return out.select("_key", *DERIVED_COLUMNS, "is_altered_phone")

        return dense_index_with_total(narrow, ["_key"], INDEX, start=0, transform=derive)

    # Sources are numbered independently (their Spark jobs overlap) and then shifted by the rows
    # of the sources before them.
    with ThreadPoolExecutor(max(1, len(sources))) as pool:
        parts = list(pool.map(number_one, sources))
    indexed, offsets = [], []
    for numbered, total in parts:
        indexed.append(numbered.withColumn(INDEX, F.col(INDEX) + F.lit(start)) if start else numbered)
        offsets.append(start)
        start += total
    return indexed, offsets, start


def cluster_rows(labels: DataFrame, mode: str, first_source_rows: int) -> DataFrame:
    """Number qualifying components and mark duplicates: ``(original_row_index, cluster_id, is_duplicate)``.

    Internal mode: every component gets a number and all rows but the smallest are duplicates.
    Cross mode: only components with rows of both sources get a number, and exactly their second
    source rows are duplicates. Rows of the first source are those below ``first_source_rows``.
    """
    idx = F.col(INDEX)
    comps = labels.groupBy("label").agg(F.max(INDEX).alias("_last"))
    if mode == "cross":
        qualifying = comps.filter((F.col("label") < first_source_rows) & (F.col("_last") >= first_source_rows))
    else:
        qualifying = comps
    numbers = dense_index(qualifying.select("label"), ["label"], "cluster_no", start=1)
    # Rows of components without a number (cross mode, one source only) drop out of the inner join.
    members = join_per_key(labels, numbers, ["label"])
    duplicate = (idx >= first_source_rows) if mode == "cross" else (idx != F.col("label"))
    return members.select(INDEX, cluster_id_text(F.col("cluster_no")).alias("cluster_id"),
                          duplicate.alias("is_duplicate"), "label")


def link(sources: Sequence[ContactSource], mode: str = "internal",
         match_fields: Sequence[str] = ("email", "phone"), area_codes: Iterable[str] = (),
         free_domains: Iterable[str] = ()) -> LinkResult:
    """Run numbering, cleansing, linkage and clustering; return the narrow per-row outcome per source."""
    if not 1 <= len(sources) <= 2:
        raise ValueError("one or two contact sources are supported")
    numbered = number_rows(sources, area_codes)
    return link_numbered(numbered, sources, mode, match_fields, free_domains)


def link_numbered(numbered: tuple[list[DataFrame], list[int], int], sources: Sequence[ContactSource],
                  mode: str, match_fields: Sequence[str], free_domains: Iterable[str] = ()) -> LinkResult:
    """Linkage and clustering over sources already numbered and cleansed by ``number_rows``.

    Several runs over the same sources with different match fields can share one ``number_rows``.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if mode == "cross" and len(sources) != 2:
        raise ValueError("cross mode needs two sources")
    indexed, offsets, total_rows = numbered
    graph_rows = indexed[0].drop("_key")
    for other in indexed[1:]:
        graph_rows = graph_rows.unionByName(other.drop("_key"))
    tokens = match_tokens(graph_rows, match_fields, free_domains)
    # Star edges of one field are already stars around each group's first row.
    one_field = len({f for f in match_fields if f in MATCH_FIELDS}) == 1
    labels = connected_components(star_edges(tokens) if one_field else token_links(tokens), already_stars=one_field)
    first_rows = offsets[1] if len(offsets) > 1 else (1 << 62)
    marks = cut_lineage(cluster_rows(labels, mode, first_rows))
    keyed = []
    for part in indexed:
        keyed.append(part.join(marks, INDEX, "left")
                     .withColumn("is_duplicate", F.coalesce(F.col("is_duplicate"), F.lit(False))))
    return LinkResult(keyed, indexed, marks, list(sources), offsets, mode, total_rows)


def result_columns(sources: Sequence[ContactSource]) -> list[str]:
    """Output order: raw columns of source 1, extra raw columns of source 2, then the helper columns."""
    raw: list[str] = []
    for s in sources:
        raw += [c for c in s.rows.columns if c not in raw]
    helpers = ["source_file", INDEX, *DERIVED_COLUMNS, *CLUSTER_COLUMNS]
    return [c for c in raw if c not in helpers] + helpers


def attach(result: LinkResult) -> DataFrame:
    """The raw rows in row order with their numbers, cleansed values and cluster marks.

    This is the one shuffle of wide rows in a run. Raw rows, numbered rows and marks are laid under each other and sorted by the
    order column together, some ``ROWS_PER_FILE`` rows to a partition, so that what belongs to a row lies next to it.
    """
    parts = []
    ends = [*result.offsets[1:], result.total_rows]
    for i, (numbered, src) in enumerate(zip(result.numbered, result.sources)):
        raw = src.rows.drop(*[c for c in HELPER_COLUMNS if c in src.rows.columns])
        mapping = src.field_mapping()
        moved = [*raw.columns, *[c for c in contact_columns(mapping) if c not in raw.columns]]
        values, marks = numbered.select(INDEX, *FLAGS), result.marks.select(INDEX, "cluster_id", "is_duplicate")
        marked = numbered.select("_key", INDEX).join(marks, INDEX)
        sides = (src.rows.select(F.col(src.order_by).alias("_key"), F.struct(*moved).alias("_raw")),
                 numbered.select("_key", F.struct(*values.columns).alias("_values")),
                 marked.select("_key", F.struct("cluster_id", "is_duplicate").alias("_marks")))
        stacked = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
        same_row = Window.partitionBy("_key")
        files = max(1, -(-(ends[i] - result.offsets[i]) // ROWS_PER_FILE))
        placed = stacked.repartitionByRange(files, "_key").select(
            "_raw", *[F.first(c, ignorenulls=True).over(same_row).alias(c) for c in ("_values", "_marks")])
        texts = cleansed_texts({name: f"_raw.{column}" for name, column in mapping.items() if column})
        parts.append(placed.filter("_raw is not null and _values is not null").select(
            *[F.col("_raw").getField(c).alias(c) for c in raw.columns], "_values.*", "_marks.cluster_id",
            F.coalesce("_marks.is_duplicate", F.lit(False)).alias("is_duplicate"),
            F.lit(SOURCE_LABELS[i]).alias("source_file"), *[text.alias(name) for name, text in texts.items()])
            .withColumn("email_domain", C.email_domain("clean_email"))
            .withColumn("domain_token", C.domain_token("clean_website", "email_domain")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*result_columns(result.sources))


def deduplicate(sources: Sequence[ContactSource], mode: str = "internal",
                match_fields: Sequence[str] = ("email", "phone"), area_codes: Iterable[str] = (),
                free_domains: Iterable[str] = ()) -> DataFrame:
    """The whole run: every input row with tracking, cleansed, validity and cluster columns."""
    return attach(link(sources, mode, match_fields, area_codes, free_domains))


def narrow_result(result: LinkResult) -> DataFrame:
    """Every row's source, row index, cleansed values, flags and cluster marks, without raw columns."""
    parts = [k.drop("_key", "label").withColumn("source_file", F.lit(SOURCE_LABELS[i]))
             for i, k in enumerate(result.keyed)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keys_only(result: LinkResult) -> DataFrame:
    """``(source_file, original_row_index, cluster_id, is_duplicate)`` for every row, no wide columns."""
    parts = [k.select(F.lit(SOURCE_LABELS[i]).alias("source_file"), INDEX, "cluster_id", "is_duplicate")
             for i, k in enumerate(result.keyed)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
