"""The shift log against shifts built from all trips at once, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from meterline.sources.tables import TRIP_LINES_SCHEMA
from meterline.streaming.shifts import ShiftLog, line_stream, run_shift_log

START = dt.datetime(2019, 10, 7)


def made_up_trips():
    rng = random.Random(4)
    starts = [rng.randint(0, 6000) for _ in range(160)]
    return [(rng.choice(["ann", "ann", "", "bob"]), s, s + rng.choice([0, 5, 20, 90]), rng.randint(-3, 30)) for s in starts]


def line(i, trip):
    driver, start, end, amount = trip
    at = [(START + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S") for m in (start, end)]
    return (i, "made-up.csv", i, f"M,{driver},{at[0]},{at[1]},60,1,0,0,0,0,CSH,1,0,0,0,0,{amount}.50")


def shifts_of(trips):
    found = []
    for driver in {t[0] for t in trips}:
        until = None
        for _, start, end, amount in sorted(t for t in trips if t[0] == driver):
            if until is None or start > until + 60:
                found.append([driver, start, end, 0, Decimal(0)])
                until = end
            until = max(end, until)
            shift = found[-1]
            found[-1] = [driver, shift[1], until, shift[3] + 1, shift[4] + Decimal(f"{amount}.50")]
    return sorted((d, START + dt.timedelta(minutes=s), START + dt.timedelta(minutes=e), n, a) for d, s, e, n, a in found)


@pytest.mark.parametrize("order", ["time", "reverse", "mixed"])
def test_log_equals_shifts_of_all_trips(spark, scratch, order):
    trips = made_up_trips()
    if order != "mixed":
        trips.sort(key=lambda t: t[1], reverse=order == "reverse")
    lines = [line(i, t) for i, t in enumerate(trips)]
    log = ShiftLog(spark, scratch)
    for batch in range(4):
        rows = spark.createDataFrame(lines[40 * batch:40 * batch + 40], TRIP_LINES_SCHEMA)
        log.add(rows, batch)
        if batch == 2:  # a restart repeats the last batch
            log = ShiftLog(spark, scratch)
            log.add(rows, batch)
        # The log is right while the stream runs, not only at its end.
        assert sorted(map(tuple, log.shifts().collect())) == shifts_of(trips[:40 * batch + 40])


def test_stream_resumes_and_survives_batches_without_trips(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    arrive = lambda *rows: spark.createDataFrame(rows, TRIP_LINES_SCHEMA).write.mode("append").parquet(feed)
    arrive((0, "made-up.csv", 0, "not a trip"), (1, "made-up.csv", 1, None))
    assert run_shift_log(line_stream(spark, feed), out).count() == 0
    arrive(line(2, ("ann", 0, 10, 1)), line(3, ("ann", 130, 140, 1)))
    assert run_shift_log(line_stream(spark, feed), out).count() == 2
    arrive(line(4, ("ann", 70, 71, 1)))  # late: exactly 60 minutes after one, 59 before the other
    joined = run_shift_log(line_stream(spark, feed, max_files=1), out).collect()
    assert [(r.shift_start, r.n_trips, r.total_amount) for r in joined] == [(START, 3, Decimal("4.50"))]
