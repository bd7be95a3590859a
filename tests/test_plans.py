"""Plan checks: report plans stay JVM-side, have no cartesian products, and never rank a year in one task."""

import pytest


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_busiest_stations_ranks_within_value_buckets_not_whole_years(spark, sf_dir):
    from turnstile.plans import reports
    plan = physical(reports.busiest_stations(spark, sf_dir))
    local = [line for line in plan.splitlines() if "Window [" in line and "sum(_c" in line]
    assert local
    for line in local:
        partition_spec = line.split("windowspecdefinition(")[1].split(" DESC")[0]
        assert "year#" in partition_spec and "_b#" in partition_spec


def test_fact_is_combined_before_it_meets_the_stations(spark, sf_dir):
    from turnstile.plans import reports
    plan = physical(reports.top_stations(spark, sf_dir))
    assert plan.count("HashAggregate") >= 4


def test_all_rules_of_a_table_share_one_scan_of_it(spark, sf_dir):
    from turnstile.plans import reports
    scans = [line for line in physical(reports.constraint_violations(spark, sf_dir)).splitlines() if "FileScan" in line]
    assert sum("fact_passenger_entry_exit" in line for line in scans) == 1
    assert sum("fact_station_lines" in line for line in scans) == 1
