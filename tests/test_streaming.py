"""Streaming jobs over landing folders the tests fill one file at a time.

Every row is made up for these tests.  Each job is stopped after each
arrival and started again from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from care_density import schemas
from care_density.operators.keyed import upsert
from care_density.plans.loads import clean_hospitals, clean_providers
from care_density.plans.reports import doctors_by_zip
from care_density.sources.store import TableStore
from care_density.streaming import deliveries
from care_density.streaming.deliveries import load_provider_deliveries, track_doctor_totals
from care_density.streaming.requests import answer_requests, daily_late_share, hourly_route_traffic


def _provider_file(path, rows):
    cols = {n: [] for n in schemas.PROVIDER_RAW_NAMES}
    for row in rows:
        wide = [None] * 67
        for pos, value in zip(schemas.PROVIDER_KEPT_POSITIONS, row):
            wide[pos] = value
        for name, value in zip(schemas.PROVIDER_RAW_NAMES, wide):
            cols[name].append(value)
    pq.write_table(pa.table({k: pa.array(v, pa.string()) for k, v in cols.items()}), path)


FIRST = [("1", "MD", "1 Oak", None, "Alder", "CA", "92521", "555", "Cardiology"),
         ("2", "MD", "2 Oak", None, "Alder", "CA", "92521", "555", "Pediatrics"),
         ("2", "MD", "2 Oak", None, "Alder", "CA", "92521", "555", "Pediatrics"),
         ("3", "", "3 Oak", None, "Alder", "CA", "92521", "555", "Oncology")]
SECOND = [("2", "DO", "2 Elm", None, "Birch", "NY", "10001", "555", "Pediatrics"),
          ("1", "MD", "1 Oak", None, "Alder", "CA", "K1A0B1", "555", "Cardiology"),
          ("4", "MD", "4 Oak", None, "Cedar", "TX", "73301", "555", "Neurology")]


def test_provider_deliveries_resume_and_never_apply_twice(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = TableStore(spark, str(tmp_path / "tables"))
    _provider_file(str(landing / "00000.parquet"), FIRST)
    load_provider_deliveries(spark, str(landing), str(tmp_path / "ckpt"), store)
    _provider_file(str(landing / "00001.parquet"), SECOND)
    after = load_provider_deliveries(spark, str(landing), str(tmp_path / "ckpt"), store)
    first = clean_providers(spark.read.schema(schemas.PROVIDERS_RAW).parquet(str(landing / "00000.parquet")))
    second = clean_providers(spark.read.schema(schemas.PROVIDERS_RAW).parquet(str(landing / "00001.parquet")))
    want = sorted(tuple(r) for r in upsert(first, second, ["npi"]).collect())
    assert sorted(tuple(r) for r in after.collect()) == want
    # A lost checkpoint replays both files in order, which changes nothing.
    replay = load_provider_deliveries(spark, str(landing), str(tmp_path / "ckpt2"), store)
    assert sorted(tuple(r) for r in replay.collect()) == want


def test_a_new_folder_with_a_new_checkpoint_is_applied_too(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    for name, rows in [("a", FIRST), ("b", SECOND)]:
        (tmp_path / name).mkdir()
        _provider_file(str(tmp_path / name / "file.parquet"), rows)
        after = load_provider_deliveries(spark, str(tmp_path / name), str(tmp_path / f"ckpt-{name}"), store)
    assert {r["npi"]: r["credential"] for r in after.collect()} == {"1": "MD", "2": "DO", "4": "MD"}


def test_a_delivery_in_parts_with_other_header_names(spark, tmp_path):
    """The greatest row of a repeated npi stays, whichever part it is in."""
    folder = tmp_path / "landing" / "first"
    folder.mkdir(parents=True)
    rows = [("2", c, "2 Oak", None, "Alder", "CA", "92521", "555", "Oncology") for c in ("MD", "DO")]
    for i, row in enumerate(rows):
        _provider_file(str(folder / f"{i}.parquet"), [row])
        table = pq.read_table(folder / f"{i}.parquet")
        pq.write_table(table.rename_columns([f"c{k}" for k in range(67)]), folder / f"{i}.parquet")
    after = load_provider_deliveries(spark, str(tmp_path / "landing"), str(tmp_path / "ckpt"),
                                     TableStore(spark, str(tmp_path / "tables")))
    assert [(r["npi"], r["credential"]) for r in after.collect()] == [("2", "MD")]


def test_log_files_of_any_age_and_order_count_once(spark, tmp_path):
    """Six made-up log files with equal modification times, latest first, then
    all of them again with a new checkpoint."""
    landing = tmp_path / "log"
    landing.mkdir()
    start = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    for i in range(6):
        at = start - dt.timedelta(hours=5 * i)
        row = {"request_id": [i, i], "requested_at": [at] * 2, "logged_at": [at] * 2, "path": ["/1a&92521"] * 2}
        pq.write_table(pa.table(row), landing / f"{i}.parquet")
        os.utime(landing / f"{i}.parquet", (1_800_000_000, 1_800_000_000))
    store = TableStore(spark, str(tmp_path / "tables"))
    for checkpoint in ("one", "two"):
        out = daily_late_share(spark, str(landing), str(tmp_path / checkpoint), store)
        assert sum(r["requests"] for r in out.collect()) == 6


def test_totals_catch_up_after_a_stop_between_the_two_writes(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = [f.name for f in schemas.HOSPITALS_RAW.fields]
    row = ("H1", "A", None, None, None, "11111", None, 1.0, 1.0, None, "5")
    pq.write_table(pa.table({n: pa.array([v], pa.float32() if n in ("x", "y") else pa.string())
                             for n, v in zip(names, row)}), landing / "0.parquet")
    store = TableStore(spark, str(tmp_path / "tables"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "write_totals", stop)
        with pytest.raises(Exception, match="stopped"):
            track_doctor_totals(spark, str(landing), str(tmp_path / "ckpt"), store)
    assert store.exists("hospitals") and not store.exists("doctor_totals")
    totals = track_doctor_totals(spark, str(landing), str(tmp_path / "ckpt"), store)
    assert [tuple(r) for r in totals.collect()] == [("11111", 1, 5)]


def test_doctor_totals_follow_moving_hospitals(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = [f.name for f in schemas.HOSPITALS_RAW.fields]

    def write(path, rows):
        cols = list(zip(*rows))
        arrays = [pa.array(c, pa.float32() if n in ("x", "y") else pa.string())
                  for n, c in zip(names, cols)]
        pq.write_table(pa.table(dict(zip(names, arrays))), path)
    write(str(landing / "00000.parquet"), [
        ("H1", "A", None, None, None, "11111", None, 1.0, 1.0, None, "5"),
        ("H2", "B", None, None, None, "22222", None, 1.0, 1.0, None, "7"),
        ("H3", "C", None, None, None, "22222", None, 1.0, 1.0, None, "N/A")])
    store = TableStore(spark, str(tmp_path / "tables"))
    track_doctor_totals(spark, str(landing), str(tmp_path / "ckpt"), store)
    write(str(landing / "00001.parquet"), [
        ("H1", "A", None, None, None, "22222", None, 1.0, 1.0, None, "6"),
        ("H2", "B", None, None, None, "22222", None, 1.0, 1.0, None, "bad")])
    totals = track_doctor_totals(spark, str(landing), str(tmp_path / "ckpt"), store)
    assert sorted(tuple(r) for r in totals.collect()) == [("22222", 2, 13)]
    both = clean_hospitals(spark.read.schema(schemas.HOSPITALS_RAW).parquet(str(landing)))
    assert both.count() == 2 and doctors_by_zip(both).count() == 1


def _log_file(path, rows):
    ids, req, logged, paths = zip(*rows)
    pq.write_table(pa.table({
        "request_id": pa.array(ids, pa.int64()),
        "requested_at": pa.array(req, pa.timestamp("us")),
        "logged_at": pa.array(logged, pa.timestamp("us")),
        "path": pa.array(paths, pa.string())}), path)


T0 = dt.datetime(2026, 1, 5, 10, 15)
LOG_1 = [(1, T0, T0, "/1a&11111"), (2, T0, T0, "/2a&11111&Cardiology"),
         (2, T0, T0, "/2a&11111&Cardiology"), (3, T0, T0, "/favicon.ico")]
# Logged two days after it was made: counts in its own hour.
LATE = T0 + dt.timedelta(days=2)
LOG_2 = [(4, T0 - dt.timedelta(hours=1), LATE, "/1b&11111"), (5, LATE, LATE, "/1a&22222"),
         (5, LATE, LATE, "/1a&22222")]


def hour(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0)


def test_hourly_traffic_counts_late_rows_in_their_hour(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = TableStore(spark, str(tmp_path / "tables"))
    _log_file(str(landing / "00000.parquet"), LOG_1)
    hourly_route_traffic(spark, str(landing), str(tmp_path / "ckpt"), store)
    _log_file(str(landing / "00001.parquet"), LOG_2)
    got = hourly_route_traffic(spark, str(landing), str(tmp_path / "ckpt"), store)
    assert sorted(tuple(r) for r in got.collect()) == sorted([
        ("1a", hour(T0), 1), ("2a", hour(T0), 1), ("1b", hour(T0) - dt.timedelta(hours=1), 1),
        ("1a", hour(LATE), 1)])
    late = daily_late_share(spark, str(landing), str(tmp_path / "ckpt_late"),
                            TableStore(spark, str(tmp_path / "tables_late")))
    assert {r["day"]: (r["requests"], r["late"]) for r in late.collect()} == {
        T0.date(): (4, 1), LATE.date(): (1, 0)}


def test_answers_are_written_once_per_request(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    index = spark.createDataFrame([("1a", "11111", "", 1), ("2a", "11111", "Cardiology", 1)],
                                  "route string, zipcode string, spec_key string, rows_found long")
    _log_file(str(landing / "00000.parquet"), LOG_1)
    answer_requests(spark, str(landing), index, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    _log_file(str(landing / "00001.parquet"), LOG_2)
    got = answer_requests(spark, str(landing), index, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert sorted((r["request_id"], r["rows_found"]) for r in got.collect()) == [
        (1, 1), (2, 1), (4, 0), (5, 0)]
    assert got.where(F.col("route").isNull()).count() == 0
