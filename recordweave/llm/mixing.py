"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size, and from it an expected number of copies for each of its documents. The whole
part is certain: every document is taken that often. The rest is a sample of fixed size: documents are ranked
by their random odds divided by the odds of being included (Rosén's Pareto sampling), and the first ones are
taken until the source's target is reached.

The rank where a source stops is found without sorting the source: sizes are added up per rank interval, and
only the interval in which the target falls is looked at row by row. The outcome is one row per source, so the
documents themselves are never shuffled: whether a row is taken follows from its own hash and its source's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.llm.columns import WORD, free_name
from recordweave.session import cut_lineage

MAX_COPIES = 2
# Rank intervals per source; the last step sorts one interval, a source's rows divided by this.
INTERVALS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size, weight)``: shares of ``total`` by weight, none above
    ``max_copies`` times its source; what a source cannot take is shared again by weight.

    Sources that reach their limit are those with the least room for their weight, so one pass in that order
    finds them all.
    """
    limit = F.col("source_size") * max_copies
    by_room = Window.orderBy(F.col("room"), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (sizes.withColumn("total", total)
              .withColumn("room", F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(F.lit(float("inf"))))
              .withColumns({"used": F.coalesce(F.sum(limit).over(before), F.lit(0)),
                            "weights": F.sum("weight").over(onwards)})
              .withColumn("share", F.when(F.col("weights") > 0, (F.col("total") - F.col("used")) / F.col("weights")))
              .withColumn("full", F.coalesce(F.col("share") >= F.col("room"), F.lit(False))))
    # The first source that is not full sets the size per weight of all others.
    level = F.min(F.when(~F.col("full"), F.struct("room", "source", "share"))).over(Window.partitionBy())
    return ranked.withColumn("target", F.when(F.col("full"), limit).otherwise(
        F.col("weight") * level["share"]).cast("double")).select("source", "source_size", "weight", "target")


def _rank(rate: Column, chance: Column, preference: Column) -> Column:
    """Pareto rank in (0, 1]: the odds of ``chance`` divided by the odds of inclusion, written as a probability."""
    part = rate - F.floor(rate)
    included = part * F.greatest(F.coalesce(preference.cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.coalesce(F.try_divide(chance * (1 - part), chance * (1 - part) + (1 - chance) * included), F.lit(1.0))


def _chance(seed: int, doc_id: Column, text: Column) -> Column:
    """A number in (0, 1) that depends only on the seed and the document."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def mixing_plan(docs: DataFrame, weights: DataFrame, growth: float, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", preference: Column | None = None,
                max_copies: int = MAX_COPIES, seed: int = 1) -> DataFrame:
    """One row per source: its size in words, its target, and up to which rank its documents are taken."""
    liking = F.lit(1.0) if preference is None else preference
    rows = cut_lineage(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                                   liking.alias("liking"), _chance(seed, F.col(id_col), F.col(text_col)).alias("chance")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = (sizes.join(weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight")),
                          F.col("source").eqNullSafe(F.col("of")), "left")
               .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    total = F.sum("source_size").over(Window.partitionBy()) * growth
    targets = source_targets(weighed, total, max_copies).select(F.col("source").alias("of"), "target")
    rates = cut_lineage(weighed.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate")))

    per_source = rates.select(F.col("source").alias("of"), "target", "rate")
    ranked = (rows.join(per_source, F.col("source").eqNullSafe(F.col("of")))
              .select("source", "size", "target", F.floor("rate").alias("certain"),
                      _rank(F.col("rate"), F.col("chance"), F.col("liking")).alias("rank")))
    interval = F.least(F.floor(F.col("rank") * INTERVALS), F.lit(INTERVALS - 1)).alias("interval")
    # Documents that are taken max_copies times already have nothing to add.
    spare = F.when(F.col("certain") < max_copies, F.col("size")).otherwise(F.lit(0))
    sums = ranked.groupBy("source", interval).agg(
        F.sum(spare).alias("spare"), F.sum(F.col("size") * F.col("certain")).alias("certain"), F.first("target").alias("target"))
    whole = Window.partitionBy("source")
    running = whole.orderBy("interval")
    stops = (sums.withColumns({"wanted": F.col("target") - F.sum("certain").over(whole),
                               "upto": F.sum("spare").over(running)})
             .withColumn("below", F.col("upto") - F.col("spare"))
             # The interval in which the source reaches its target; the last one when it never does.
             .withColumn("last", F.max("interval").over(whole))
             .filter((F.col("upto") >= F.col("wanted")) | (F.col("interval") == F.col("last")))
             .groupBy("source").agg(F.min(F.struct("interval", "below", "wanted")).alias("stop"))
             .select(F.col("source").alias("of"), "stop.*"))
    stops = cut_lineage(stops.withColumnRenamed("interval", "stop"))
    # A document is taken when that brings the source closer to its target; equal ranks go together.
    inside = (ranked.select("source", "rank", interval, spare.alias("spare"))
              .join(stops, F.col("source").eqNullSafe(F.col("of")) & (F.col("interval") == F.col("stop")))
              .groupBy("source", "rank", "below", "wanted").agg(F.sum("spare").alias("spare"))
              .withColumn("upto", F.col("below") + F.sum("spare").over(whole.orderBy("rank")))
              .filter(F.col("upto") - F.col("spare") / 2 <= F.col("wanted"))
              .groupBy("source").agg(F.max("rank").alias("last_rank")).select(F.col("source").alias("in"), "last_rank"))
    return (rates.join(stops.select("of", "stop"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .join(inside, F.col("source").eqNullSafe(F.col("in")), "left").drop("in")
            .select("source", "source_size", "target", "rate", "stop", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank")))


def mix_sources(docs: DataFrame, weights: DataFrame, growth: float = 1.5, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", preference: Column | None = None,
                max_copies: int = MAX_COPIES, seed: int = 1, copies_col: str = "copies", sizes: bool = True) -> DataFrame:
    """``docs`` with ``copies_col`` (how often the mix takes each row) and, with ``sizes``, ``source_size`` and ``target``.

    ``weights(source, weight)`` shares ``growth`` times all words between the sources; a source missing there
    has weight 0. Sources take at most ``max_copies`` times their size, and so does every document.
    ``preference`` (a number per row, null as 0) multiplies a document's odds of being in the sampled part.
    A source's words come to its target within half a document. The same seed gives the same mix. Null is a
    source of its own, texts without words can be taken but add nothing, and rows that are equal in id and text
    are taken equally often.
    """
    plan = cut_lineage(mixing_plan(docs, weights, growth, id_col, source_col, text_col, preference, max_copies, seed))
    of = free_name(docs, "mix_plan")
    joined = docs.join(plan.select(F.struct(*plan.columns).alias(of)),
                       docs[source_col].eqNullSafe(F.col(f"{of}.source")), "left")
    rate = F.col(f"{of}.rate")
    liking = F.lit(1.0) if preference is None else preference
    rank = _rank(rate, _chance(seed, F.col(id_col), F.col(text_col)), liking)
    interval = F.least(F.floor(rank * INTERVALS), F.lit(INTERVALS - 1))
    stop = F.col(f"{of}.stop")
    more = (interval < stop) | ((interval == stop) & (rank <= F.col(f"{of}.last_rank")))
    copies = F.least(F.floor(rate) + more.cast("long"), F.lit(max_copies).cast("long"))
    by_source = {c: F.col(f"{of}.{c}") for c in ("source_size", "target") if sizes}
    return joined.withColumns({copies_col: copies} | by_source).drop(of)
