"""Laws of the jobs whose output is open: written reports, published messages, batch counts."""

import json

import pyarrow.parquet as pq

from tests.oracle import rows_of
from turnstile.plans import streams, warehouse
from turnstile.star import read_star

FIELDS = ("id", "stationName", "lineName", "towards", "expectedArrival", "vehicleId", "platformName",
          "direction", "destinationName", "timestamp", "timeToStation", "currentLocation", "timeToLive")


def test_report_batch_writes_exactly_the_operator_results(spark, sf_dir, tmp_out):
    summary = {r["report"]: r for r in warehouse.sample_query_report(spark, sf_dir, out=tmp_out).collect()}
    expected = warehouse.sample_queries(read_star(spark, sf_dir))
    assert set(summary) == set(expected) and len(summary) == 10
    for name, df in expected.items():
        written = spark.read.parquet(summary[name]["path"])
        assert summary[name]["rows"] == written.count()
        assert rows_of(written.toPandas()) == rows_of(df.toPandas()), name


def test_ridership_report_writes_its_four_results(spark, sf_dir, tmp_out):
    summary = {r["report"]: r["rows"] for r in warehouse.ridership_report(spark, sf_dir, out=tmp_out).collect()}
    expected = warehouse.ridership_reports(read_star(spark, sf_dir))
    assert summary == {name: df.count() for name, df in expected.items()}


def _expected_messages(path):
    """Published (key, fields) pairs computed with plain Python from the landed responses."""
    table = pq.read_table(path).to_pylist()
    out = []
    for r in sorted(table, key=lambda r: (r["requested_at"], r["response_id"])):
        body = r["body"]
        if body is None or not body.lstrip().startswith("["):
            continue
        try:
            items = json.loads(body)
        except ValueError:
            continue
        for item in items:
            fields = {f: (str(item[f]) if not isinstance(item[f], str) else item[f])
                      for f in FIELDS if item.get(f) is not None}
            out.append((fields.get("id"), fields))
    return out


def _ordered(pairs):
    return sorted(pairs, key=lambda p: (p[0] is None, p[0] or "", json.dumps(p[1], sort_keys=True)))


def test_published_messages_parse_back_to_the_response_fields(spark, sf_dir, tmp_out):
    got = [(r["key"], json.loads(r["value"])) for r in
           streams.arrivals_publish(spark, sf_dir, out=tmp_out).orderBy("key", "value").collect()]
    want = _expected_messages(f"{sf_dir}/arrival_responses.parquet")
    assert _ordered(got) == _ordered(want)


def test_batch_counts_add_up_to_every_message(spark, sf_dir, tmp_out):
    rows = streams.stream_batch_counts(spark, sf_dir, out=tmp_out).collect()
    assert rows and len({r["batch_id"] for r in rows}) == len(rows) and all(r["count"] > 0 for r in rows)
    assert sum(r["count"] for r in rows) == pq.read_metadata(f"{sf_dir}/arrival_messages.parquet").num_rows


def test_word_count_export_writes_one_ordered_csv_file_with_a_header(spark, sf_dir, tmp_out):
    import csv
    import glob
    rows = warehouse.word_count_export(spark, sf_dir, out=f"{tmp_out}/wc").collect()
    parts = glob.glob(f"{tmp_out}/wc/part-*")
    assert len(parts) == 1
    lines = list(csv.reader(open(parts[0], newline="", encoding="utf-8")))
    assert lines[0] == ["word", "count"] and len(lines) == len(rows) + 1
    assert [(w, int(c)) for w, c in lines[1:]] == [(r["word"], r["count"]) for r in rows]
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
