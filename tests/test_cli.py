"""The command-line runner finds every job and runs one."""

from turnstile.__main__ import jobs, main
from turnstile.plans import reports, streams, warehouse


def test_every_job_is_reachable_by_name():
    found = jobs()
    for name in ("top_stations", "sheet_to_star", "arrivals_to_keyed_store", "model_lines", "export_verified"):
        assert name in found
    assert found["top_stations"] is reports.top_stations
    assert found["word_count_export"] is warehouse.word_count_export
    assert found["arrival_latency"] is streams.arrival_latency
    assert "register_star_files" not in found


def test_runner_saves_a_job_result(spark, sf_dir, tmp_out):
    main(["top_stations", sf_dir, "--save", f"{tmp_out}/top", "--show", "0"])
    assert spark.read.parquet(f"{tmp_out}/top").count() == 10
