"""Raw input with faults, made up for the tests, and sessions in other time zones."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from meterline.functions.times import epoch_micros, parse_timestamp
from meterline.operators import geo, posts, trip_lines
from meterline.plans import jobs

FIELDS = ["M1", "D1", "2019-10-07 07:00:00", "2019-10-07 07:10:00", "600", "2.5", "-73.98", "40.75", "-73.97", "40.76",
          "CSH", "10.00", "0", "0.50", "0", "0", "10.50"]


def line(**changed):
    return ",".join(changed.get(f"f{i}", value) for i, value in enumerate(FIELDS))


def lines_table(spark, path, lines):
    rows = [(i, "a", i, text) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, source_file string, line_no long, line string").write.parquet(path)
    return path


def test_oversized_amount_does_not_stop_the_job(spark, scratch):
    path = lines_table(spark, f"{scratch}/lines", [line(), line(f1="D2", f16="1e20")])
    best = {r.hack_license: r.per_minute for r in jobs.driver_earnings(spark, path, f"{scratch}/out").collect()}
    assert best["D1"] == 1.05


def test_ids_may_end_in_a_carriage_return(spark, scratch):
    path = lines_table(spark, f"{scratch}/lines", [line(), "M4\r"])
    worst = jobs.taxi_gps_errors(spark, path, f"{scratch}/out").collect()
    assert {r.medallion for r in worst} <= {"M1", "M4\r"}


def test_line_ends_are_not_ignored(spark):
    texts = spark.createDataFrame([("2019-10-07 07:00:00",), ("2019-10-07 07:00:00\r",), ("2019-10-07 07:00:00\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_timestamp(F.col("t"))).collect()] == [False, True, True]
    amounts = spark.createDataFrame([("10.00",), ("10.5000",), ("10.00000000001",), ("10.001",)], "t string")
    assert [r[0] is None for r in amounts.select(trip_lines.parse_amount(F.col("t"))).collect()] == [False, False, True, True]
    powers = {"1.00000000001e0": None, "1.05e1": 10.5, "1.055E1": decimal.Decimal("10.55"), "1.0555E1": None, "1e-40": None, "0e-40": 0, "1250e-2": 12.5, "1e9": 1e9, "1e10": None}
    rows = spark.createDataFrame([(t,) for t in powers], "t string").select("t", trip_lines.parse_amount(F.col("t")).alias("a")).collect()
    assert {r.t: r.a for r in rows} == powers
    empty_last = spark.createDataFrame([(",".join(FIELDS[:-1]) + ",\r",)], "line string")
    assert empty_last.select(F.size(trip_lines.fields_without_trailing_empties(F.col("line")))).first()[0] == 17


@pytest.mark.parametrize("tail", ["", " ", " garbage", "{}", ",{}", "}", "]", ',"q":2', ',"end":1}', ",1]", ",1],1]", "},1]", ",", ',1', "//"])
def test_payload_must_be_one_complete_object(spark, tail):
    payload = '{"id":1,"created_at":"2019-10-07 09:00:00","text":"a","user":{"screen_name":"b","followers_count":3}}' + tail
    feed = spark.createDataFrame([(1, None, payload)], "msg_id long, received_at timestamp_ntz, payload string")
    assert [r.reason for r in posts.malformed_posts(feed).collect()] == ([] if not tail.strip() else ["bad_json"])


def test_results_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    moment = dt.datetime(2019, 3, 10, 2, 30)  # skipped by New York clocks
    found = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            trips = spark.createDataFrame([("M", 40.75, -73.98, moment)], "medallion string, dropoff_latitude double, dropoff_longitude double, dropoff_datetime timestamp_ntz")
            pois = geo.poi_cell_index(spark.createDataFrame([(40.75, -73.98, "p", "c")], "lat double, lon double, poi string, category string"))
            clock = geo.cell_clock_dropoffs(trips, pois, "minute").first()
            found.append((clock["clock_minute"], trips.select(epoch_micros(F.col("dropoff_datetime"))).first()[0]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [("02:30", int((moment - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000)] * 2
