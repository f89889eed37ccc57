"""Joins that hold up when a few keys have most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this fraction of all rows is hot, so there are fewer hot keys than this.
HOT_KEYS = 1000


def with_facts(rows: DataFrame, key_col: str, facts: DataFrame, fact_key: str, spread: int = 64,
               count_col: str | None = None) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has at most one row per key; null is a
    key like any other, and a row without a fact gets nulls.

    Facts are copied ``spread`` times, and a row meets the copy for the partition it comes
    from, which is the same when a lost task runs again. So a key with a third of all rows
    is the work of that many tasks. Where ``facts`` may have many keys, ``count_col`` names its
    column with the number of rows of each key; then only facts of hot keys are copied."""
    part, copies = F.spark_partition_id() % spread, F.lit(spread)
    if count_col:
        total = facts.agg(F.sum(count_col).alias("_all"))
        hot = facts.join(F.broadcast(total)).where(F.col(count_col) * HOT_KEYS > F.col("_all")).select(
            F.col(fact_key).alias("_key"), F.lit(True).alias("_hot"))
        hot = F.broadcast(hot)  # fewer than HOT_KEYS rows
        rows = rows.join(hot, rows[key_col].eqNullSafe(hot["_key"]), "left").drop("_key")
        facts = facts.join(hot, facts[fact_key].eqNullSafe(hot["_key"]), "left").drop("_key")
        part, copies = (F.when(F.col("_hot"), n).otherwise(least) for n, least in ((part, 0), (copies, 1)))
    dealt = rows.withColumn("_dealt", part).drop("_hot")
    copied = facts.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("_hot")
    same = (F.col("_dealt") == F.col("_copy")) & dealt[key_col].eqNullSafe(copied[fact_key])
    return dealt.join(copied, same, "left").drop("_dealt", "_copy", fact_key)
