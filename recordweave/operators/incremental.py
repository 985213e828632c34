"""Updating connected components when new rows arrive.

New rows can only join previous components, never split them. So the graph to solve is small: its vertices are
the new rows and, for each of their tokens that previous rows hold, the label of those rows' component. The
solution says which labels merge, and previous rows follow their label. Labels stay "smallest row index of the
component", so results equal a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.operators.components import connected_components
from recordweave.operators.linkage import INDEX, token_links
from recordweave.operators.skew import join_per_key
from recordweave.session import cut_lineage


def update_components(previous: DataFrame, old_tokens: DataFrame, new_tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New ``(original_row_index, label)`` for every row in a component, and the previous rows that new rows touch.

    ``previous`` holds ``(original_row_index, label)`` for rows of previous components (singletons
    absent); ``old_tokens`` and ``new_tokens`` are ``(original_row_index, field, token)`` of the previous and
    the new rows, whose indexes are larger. A previous row is touched when its component gets a new row.
    """
    token = ["field", "token"]
    # Tables that grow with the new rows only are written, so that Spark knows their size and can broadcast small ones.
    arrived = cut_lineage(new_tokens.groupBy(*token).agg(F.min(INDEX).alias("src")))
    # All previous rows with a token are in one component, so the first of them stands for it.
    held = cut_lineage(old_tokens.join(arrived, token, "left_semi").groupBy(*token).agg(F.min(INDEX).alias(INDEX)))
    entries = previous.join(held, INDEX, "right").select(*token, F.coalesce("label", INDEX).alias("dst"))
    links = token_links(new_tokens).select("src", "dst").unionByName(entries.join(arrived, token).select("src", "dst"))
    solved = connected_components(links)

    moves = solved.select(F.col(INDEX).alias("label"), F.col("label").alias("merged"))
    members = previous.join(moves, "label", "left_semi")
    followed = join_per_key(members, moves, ["label"]).select(INDEX, F.col("merged").alias("label"))
    # New rows, and previous rows that were in no component so far.
    joined = solved.join(previous, INDEX, "left_anti")
    labels = previous.join(moves, "label", "left_anti").select(INDEX, "label").unionByName(followed).unionByName(joined)
    touched = followed.select(INDEX).unionByName(joined.select(INDEX).join(new_tokens, INDEX, "left_anti"))
    return labels, touched
