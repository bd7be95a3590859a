"""Percentiles of passenger records from small yearly summaries that can be merged for any range of years.

A summary is a KLL sketch: a sorted sample in which each value stands for a known number of records. It has a bounded
size whatever the number of records, and merging two gives the summary of both years' records together. So each new
year is summarised once, and questions about any range never read the records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.common import periods
from turnstile.star import Star

#: Values a summary keeps per level. With 2,000 a percentile is off by about 0.2% of the records at most.
SUMMARY_VALUES = 2000
PERCENTILES = (10, 25, 50, 75, 90)


def yearly_summaries(star: Star) -> DataFrame:
    """Per year the number of annual `records` and a `summary` of their passengers; copies of a record count once."""
    records = star.facts.select("entry_exit_id", "date_id", "total_entry_exit").dropDuplicates(["entry_exit_id"])
    return records.join(periods(star, annual_only=True), "date_id").groupBy("year").agg(
        F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_bigint("total_entry_exit", SUMMARY_VALUES).alias("summary"))


def range_percentiles(summaries: DataFrame) -> DataFrame:
    """Per `from_year` and `to_year` of the summaries: the number of records in between, and their percentiles."""
    first, last = summaries.select(F.col("year").alias("from_year")), summaries.select(F.col("year").alias("to_year"))
    ranges = first.join(last, F.col("from_year") <= F.col("to_year"))  # years, not records
    merged = ranges.join(summaries, F.col("year").between(F.col("from_year"), F.col("to_year"))).groupBy("from_year", "to_year").agg(
        F.sum("records").alias("records"), F.kll_merge_agg_bigint("summary", SUMMARY_VALUES).alias("summary"))
    return merged.select("from_year", "to_year", "records", *(
        F.kll_sketch_get_quantile_bigint("summary", F.lit(p / 100)).cast("double").alias(f"p{p}") for p in PERCENTILES))
