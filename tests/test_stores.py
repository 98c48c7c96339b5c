"""Versioned tables and forecast files: what is rewritten, what stays, and what comes back."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest

from tests.conftest import data_dir
from voltcast.operators.readings import days_of
from voltcast.plans.common import tables
from voltcast.plans.ingest import merged_daily_store, new_readings
from voltcast.sources.forecasts import read_forecast_files, write_forecast_files

DAYS = "series_id STRING, ds DATE, y DOUBLE"


def test_forecast_files_give_back_what_was_written(spark, tmp_path):
    run, later = dt.date(2026, 5, 4), dt.date(2026, 5, 7)
    # Made-up names with separators, quotes and spaces.
    rows = [('a,"b" ', "7j", run, run, 0.1 + 0.2, None, 1e-300), (" c", "7j", run, run, None, None, None),
            ("", "7j", run, run, 1.0, 2.0, 3.0), (" c", "7j", later, later, -1.5, 0.0, 2.5)]
    columns = "series_id STRING, model STRING, run_date DATE, ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"
    folder = str(tmp_path / "files")
    write_forecast_files(spark.createDataFrame(rows, columns), folder)
    with pytest.raises(FileExistsError):
        write_forecast_files(spark.createDataFrame(rows, columns), folder)
    assert sorted(p.name for p in (tmp_path / "files").glob("*.csv")) == [
        "forecast_7j_2026-05-04.csv", "forecast_7j_2026-05-07.csv", "forecast_7j_latest.csv"]
    (tmp_path / "files" / "forecast_30j_2026-05-07.csv").write_text(
        "series_id,ds,yhat,yhat_lower,yhat_upper\nbroken line\nx,not a day,1,2,3\n")
    good, rejected = read_forecast_files(spark, folder)
    got = {tuple(r)[1:] for r in good.collect()}
    latest = [rows[0], rows[2], rows[3]]
    assert got == {("7j", r[2], r[0], *r[3:]) for r in rows} | {("7j", None, r[0], *r[3:]) for r in latest}
    assert {r.line for r in rejected.collect()} == {"broken line", "x,not a day,1,2,3"}
    one, _ = read_forecast_files(spark, f"{folder}/forecast_7j_latest.csv")
    assert one.count() == 3
    assert [t.count() for t in read_forecast_files(spark, str(tmp_path / "none"))] == [0, 0]


def test_days_are_computed_from_one_shuffle_of_their_readings(spark, capsys):
    noon, received = dt.datetime(2026, 6, 1, 12), dt.datetime(2026, 6, 2)
    later = received + dt.timedelta(days=1)
    schema = "series_id STRING, area STRING, ds TIMESTAMP_NTZ, y DOUBLE, received_at TIMESTAMP"
    # Made-up readings: a day with a correction, one that a correction leaves incomplete, and one that isn't asked for.
    rows = [("S1", "A", noon, 1.0, received), ("S1", "B", noon, 3.0, later),
            ("S1", "A", noon + dt.timedelta(hours=1), 5.0, received),
            ("S2", "A", noon, 1.0, received), ("S2", "A", noon, None, later), ("S3", "A", noon, 1.0, received)]
    keys = spark.createDataFrame([("S1", noon.date()), ("S2", noon.date())], "series_id STRING, day DATE")
    days = days_of(spark.createDataFrame(rows, schema), keys, min_count=1)
    days.explain()
    plan = capsys.readouterr().out
    found = {r.series_id: (r.y, r.total_gwh, r.n_readings, r.newest.area) for r in days.collect()}
    assert found == {"S1": (4.0, 0.002, 2, "B"), "S2": (None, None, None, "A")}
    # One for the readings, one for the keys.
    assert plan.count("Exchange hashpartitioning(") == 2


def test_the_merged_store_ranks_the_feed_only_once(spark, capsys):
    merged_daily_store(tables(spark, data_dir("sf0.001"))).explain()
    plan = capsys.readouterr().out
    assert "daily_load.parquet" in plan and "load_readings.parquet" not in plan


def test_each_interval_takes_the_newest_reading_of_its_best_source(spark):
    # Made-up readings of one day, by hour: feed versions in order of arrival, report, API.
    cases = {1: ([1.0], 2.0, 3.0, 3.0), 2: ([1.0, 5.0, 4.0], 9.0, None, 4.0), 3: ([1.0, None], 2.0, None, 2.0),
             4: ([1.0, None], None, None, None), 5: ([], 2.0, None, 2.0), 6: ([7.0], None, None, 7.0)}
    day = dt.datetime(2026, 5, 4)
    feed = [("a", "GA01", day.replace(hour=h), y, day + dt.timedelta(days=i))
            for h, (versions, *_) in cases.items() for i, y in enumerate(versions)]
    # Two versions that arrive together: the larger one counts, and a null loses.
    feed += [("a", "GA01", day.replace(hour=7), y, day) for y in (None, 3.0, 8.0, 5.0)]
    lines = [f"{h:02}:00\t0\t0\t{c[1]}" for h, c in cases.items() if c[1] is not None]
    values = [{"start_date": f"2026-05-04T{h:02}:00:00+02:00", "value": c[2]} for h, c in cases.items() if c[2] is not None]
    body = json.dumps({"short_term": [{"type": "REALISED", "values": values}]})
    rows = new_readings(SimpleNamespace(
        load_readings=spark.createDataFrame(
            feed, "series_id STRING, area STRING, ds TIMESTAMP_NTZ, y DOUBLE, received_at TIMESTAMP"),
        load_reports=spark.createDataFrame([("conso_a_202605.xls", "\r\n".join(["04/05/2026", *lines]).encode())],
                                           "file_name STRING, content BINARY"),
        load_payloads=spark.createDataFrame([(1, "a", body)], "payload_id BIGINT, series_id STRING, body STRING"))).collect()
    expected = {h: c[3] for h, c in cases.items() if c[3] is not None} | {7: 8.0}
    assert sorted((r.ds.hour, r.y) for r in rows) == sorted(expected.items())
