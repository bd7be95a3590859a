"""Rank within groups without putting a whole group, or a whole tie, into one task.

A window partitioned by year alone sends every row of a year to one task, and a
year can hold a third of the data. Here:

1. Rows are counted per distinct (group, value), with map-side combine, so a value
   shared by many rows becomes one row.
2. Each distinct value falls in a bucket given by a monotone function of the value
   (a log scale), so a bucket holds a contiguous value range and a big group spreads
   over many buckets. The bucket is computed from the value alone, so recomputing a
   lost partition gives the same answer.
3. Inside each (group, bucket), a running sum over larger values gives the local
   rank; each bucket is shifted by the row count of the group's higher buckets,
   which all hold strictly larger values. Those offsets have one row per
   (group, bucket).
4. The rank is joined back to the rows on (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 16


def value_bucket(value: Column, per_doubling: int = BUCKETS_PER_DOUBLING) -> Column:
    """A monotone, non-decreasing bucket of a number; NULL sorts below every number."""
    v = value.cast("double")
    scaled = F.floor(F.log2(F.abs(v) + 1) * per_doubling) * F.signum(v)
    return F.coalesce(scaled.cast("long"), F.lit(-(2 ** 62)))


def rank_desc(df: DataFrame, group_by: Sequence[str], value: str, name: str,
              per_doubling: int = BUCKETS_PER_DOUBLING) -> DataFrame:
    """Add `name`: 1 + the number of rows of the same group with a larger `value` (NULLs last)."""
    groups = list(group_by)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")) \
               .withColumn("_b", value_bucket(F.col(value), per_doubling))
    larger = Window.partitionBy(*groups, "_b").orderBy(F.desc_nulls_last(value)) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_local", F.coalesce(F.sum("_c").over(larger), F.lit(0)) + 1)
    sizes = counts.groupBy(*groups, "_b").agg(F.sum("_c").alias("_n"))
    higher = Window.partitionBy(*groups).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_b", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_off"))
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in (*groups, "_b")], "_off")
    keyed = [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in (*groups, "_b")]
    ranks = local.join(offsets, keyed) \
                 .select(*[F.col(c).alias(f"_r_{c}") for c in (*groups, value)],
                         (F.col("_off") + F.col("_local")).cast("int").alias(name))
    on = [df[c].eqNullSafe(ranks[f"_r_{c}"]) for c in (*groups, value)]
    return df.join(ranks, on).drop(*[f"_r_{c}" for c in (*groups, value)])
