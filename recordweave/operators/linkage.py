"""From cleansed rows to linkage edges: match tokens, token groups and star edges.

Two rows are linked when they hold the same token in the same field. Instead of emitting every
pair inside a token group (quadratic in the group size), every row of a group is linked to the
group's first row, which gives ``k - 1`` edges for a group of ``k`` rows and the same connectivity.
Where only connectivity counts, ``token_links`` gives as many edges and moves each token once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.functions.headers import MATCH_FIELDS
from recordweave.operators.skew import with_group_min

INDEX = "original_row_index"

# Tokens that a task links at once; more are linked one lot after the other.
TOKENS_AT_ONCE = 1_000_000


def field_tokens(free_domains: Iterable[str], require_valid_email_domain: bool = False) -> dict[str, Column]:
    """The token each field contributes for a cleansed row, or null when it contributes none.

    A row without a website takes its domain token from its e-mail, even a malformed one ('n/a');
    ``require_valid_email_domain`` drops such tokens unless the e-mail is valid.
    """
    free = sorted(set(free_domains))
    domain_ok = F.col("domain_token") != ""
    if require_valid_email_domain:
        domain_ok = domain_ok & ((F.col("clean_website") != "") | F.col("is_valid_email"))
    if free:
        domain_ok = domain_ok & ~F.col("domain_token").isin(free)
    candidates = {
        "phone": F.when(F.col("is_valid_phone"), F.col("clean_phone")),
        "email": F.when(F.col("is_valid_email"), F.col("clean_email")),
        "website": F.col("clean_website"),
        "company": F.col("clean_company"),
        "name": F.col("clean_name"),
        "domain": F.when(domain_ok, F.col("domain_token")),
    }
    # '' never links two rows.
    return {f: F.when(c != "", c) for f, c in candidates.items()}


def match_tokens(rows: DataFrame, fields: Sequence[str], free_domains: Iterable[str] = (),
                 index_col: str = INDEX, require_valid_email_domain: bool = False) -> DataFrame:
    """Unpivot cleansed rows to ``(original_row_index, field, token)``, one row per field holding a token.

    Unknown field names contribute nothing. The unpivot is one projection and one explode, so the
    input is scanned once whatever the number of fields.
    """
    active = [f for f in MATCH_FIELDS if f in set(fields)]
    schema = "original_row_index bigint, field string, token string"
    if not active:
        return rows.sparkSession.createDataFrame([], schema)
    exprs = field_tokens(free_domains, require_valid_email_domain)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), exprs[f].alias("token")) for f in active])
    return (rows.select(F.col(index_col).alias("original_row_index"), F.explode(pairs).alias("t"))
            .select("original_row_index", "t.field", "t.token")
            .filter(F.col("token").isNotNull()))


def token_groups(tokens: DataFrame) -> DataFrame:
    """``(field, token, rows, first_index)`` for every token held by two or more rows.

    A hash aggregate with map-side partial counts, so a token held by millions of rows costs one
    partial row per input partition in the shuffle.
    """
    return (tokens.groupBy("field", "token")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("original_row_index").alias("first_index"))
            .filter(F.col("rows") >= 2))


def star_edges(tokens: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` linking each row of a token group to the group's first row."""
    members = with_group_min(tokens, ["field", "token"], "original_row_index", "first_index", "rows")
    return (members.filter((F.col("rows") >= 2) & (F.col("original_row_index") != F.col("first_index")))
            .select(F.col("original_row_index").alias("src"), F.col("first_index").alias("dst"))
            .distinct())


def _link_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0

    def linked() -> pa.RecordBatch:
        rows, fields, tokens = (pa.concat_arrays([b.column(i) for b in held]) for i in range(3))
        index, field, token = rows.to_numpy(), fields.dictionary_encode(), tokens.dictionary_encode()
        key = token.indices.to_numpy().astype(np.int64) * len(field.dictionary) + field.indices.to_numpy()
        first = np.full(len(token.dictionary) * len(field.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(first, key, index)
        later = index != first[key]
        # A row that isn't first needs its token no more: the link to the first row stands for it.
        return pa.RecordBatch.from_arrays([
            pa.array(index), pa.array(first[key], mask=~later), pa.array(np.where(later, index, 0)),
            *(pc.if_else(pa.array(later), None, c) for c in (fields, tokens))], ["src", "held", "spread", "field", "token"])

    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= TOKENS_AT_ONCE:
            yield linked()
            held, n = [], 0
    if n:
        yield linked()


def token_links(tokens: DataFrame) -> DataFrame:
    """``(src, dst)`` links that connect the same rows as ``star_edges``, though not always by the group's first row.

    Every task links the rows that it holds, so only one row per token and task (or lot of a task) meets those of other tasks on the token,
    however many rows share it.
    """
    linked = tokens.select(F.col("original_row_index").cast("long"), "field", "token").mapInArrow(
        _link_held, "src long, held long, spread long, field string, token string")
    first = F.min("src").over(Window.partitionBy("field", "token", "spread"))
    return linked.select("src", F.coalesce("held", first).alias("dst")).filter("src != dst")
