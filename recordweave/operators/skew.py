"""Attaching a per-key aggregate back to the rows of each key when one key may hold most rows.

The linkage jobs repeatedly aggregate rows by a key (a token, a vertex, a cluster label) and then need
the result on every row of that key. A shared switchboard number or mailbox can hold a third of all
rows, so a plain shuffle join on the key would send all of them to one task.

Every row therefore gets a salt in ``[0, SALTS)`` from its own values. The wide step is always a join
on ``(key, salt)``; only the per-``(key, salt)`` summary, at most ``SALTS`` rows for a key, meets on the
key alone. The plan is the same for every input: there is no threshold, no list of hot keys and no
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key's rows are spread over this many tasks, and its summary has at most this many rows.
SALTS = 64
_SALT = "_salt"


def _salt(*values: str) -> Column:
    return F.pmod(F.xxhash64(*values), F.lit(SALTS)).cast("int")


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``rows`` to ``per_key`` (one row per key) on ``keys``, whatever a key's share of ``rows``."""
    keys = list(keys)
    salted = rows.withColumn(_SALT, _salt(*rows.columns))
    per_slot = salted.select(*keys, _SALT).distinct().join(per_key, keys)
    return salted.join(per_slot, [*keys, _SALT]).drop(_SALT)


def with_group_min(rows: DataFrame, key: str | Sequence[str], value: str, out: str, count_out: str) -> DataFrame:
    """``rows`` plus the minimum of ``value`` and the row count over rows sharing ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    salted = rows.withColumn(_SALT, _salt(value))
    whole_key = Window.partitionBy(*keys)
    per_slot = (salted.groupBy(*keys, _SALT).agg(F.min(value).alias("_min"), F.count(F.lit(1)).alias("_rows"))
                .select(*keys, _SALT, F.min("_min").over(whole_key).alias(out),
                        F.sum("_rows").over(whole_key).alias(count_out)))
    return salted.join(per_slot, [*keys, _SALT]).drop(_SALT)
