"""Small inputs with answers worked out by hand, covering the parsing and counting rules.

All rows are made up for the tests. 2013-01-06 is a Sunday.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators import fleet, geo, pages, posts, reach, text, trip_lines
from meterline.sources.tables import POI_SCHEMA

# An ordinary trip, a 23:30 drop-off, a GPS failure, a Saturday trip, a zero pickup only,
# a stationary GPS failure, a bad distance in a cell with no POI, and a short row.
TRIP_LINES = [
    "M1,H1,2013-01-06 11:20:00,2013-01-06 11:30:00,600,2.0,-73.99,40.74,-73.9951,40.7502,CSH,10,0,0,0,0,10.00",
    "M1,H2,2013-01-06 23:25:59,2013-01-06 23:30:59,300,1.0,-73.99,40.74,-73.9949,40.7498,CRD,20,0,0,0,0,20.00",
    "M1,H1,2013-01-06 11:00:00,2013-01-06 11:10:00,600,2.0,0,0,0,0,CSH,10,0,0,0,0,10.00",
    "M2,H3,2013-01-05 11:20:00,2013-01-05 11:30:00,600,2.0,-73.99,40.74,-74.0002,40.7291,CSH,15,0,0,0,0,15.00",
    "M2,H3,2013-01-06 11:35:00,2013-01-06 11:45:00,600,2.0,0,0,-74.0002,40.7291,CSH,5,0,0,0,0,5.00",
    "M3,H4,2013-01-06 09:00:00,2013-01-06 09:00:00,0,0,0,0,0,0,CSH,3,0,0,0,0,3.00",
    "M3,H5,2013-01-06 08:00:00,2013-01-06 08:01:00,60,x,-73.99,40.74,-73.5,40.5,CSH,9,0,0,0,0,9.00",
    "M4,H6,2013-01-06 07:00:00",
]

# Cell A (40.75_-73.995) has three POI rows but two names; cell B (40.729_-74.0) has one.
POIS = [
    (40.7501, -73.9952, "Cafe", "food"),
    (40.7499, -73.9948, "Cafe", "food"),
    (40.7503, -73.9951, "Station (1,2)", "transit"),
    (40.7292, -74.0001, "Park", "leisure"),
]
CELL_A, CELL_B = "40.75_-73.995", "40.729_-74.0"


@pytest.fixture()
def lines(spark):
    rows = [(i + 1, "trips.csv", i + 1, line) for i, line in enumerate(TRIP_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, line string")


@pytest.fixture()
def poi_index(spark):
    return geo.poi_cell_index(spark.createDataFrame(POIS, POI_SCHEMA))


@pytest.fixture()
def located(lines):
    return trip_lines.located_trip_lines(lines).filter(F.col("dropoff_datetime").isNotNull())


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_gps_errors_by_hour_zero_fill(lines):
    rows = trip_lines.parse_zero_fill(lines).filter(F.col("pickup_datetime").isNotNull())
    assert as_dict(fleet.gps_errors_by_hour(rows), "hour", "n_errors") == {8: 1, 11: 1}


def test_gps_error_rate_zero_fill(lines):
    rates = as_dict(fleet.gps_error_rate(trip_lines.parse_zero_fill(lines)), "medallion", "error_pct")
    assert rates == {"M1": 33.33, "M2": 0.0, "M3": 100.0, "M4": 100.0}


def test_worst_taxis_ties_break_by_medallion(lines):
    worst = fleet.worst_gps_taxis(fleet.gps_error_rate(trip_lines.parse_zero_fill(lines)), 5)
    assert [(r["rank"], r["medallion"]) for r in worst.collect()] == [
        (1, "M3"), (2, "M4"), (3, "M1"), (4, "M2")]


def test_driver_earnings_zero_fill(lines):
    rows = trip_lines.parse_zero_fill(lines).filter(F.col("hack_license").isNotNull())
    rows = rows.withColumn("total_amount", F.col("total_amount").cast("decimal(28,10)"))
    rates = as_dict(fleet.driver_earnings_rate(rows), "hack_license", "per_minute")
    assert rates == {"H1": 1.0, "H2": 4.0, "H3": 1.0, "H4": 0.0, "H5": 0.0, "H6": 0.0}


def test_drivers_per_taxi_needs_complete_lines(lines):
    complete = trip_lines.complete_trip_lines(lines)
    assert as_dict(fleet.drivers_per_taxi(complete), "medallion", "n_drivers") == {
        "M1": 2, "M2": 1, "M3": 2}


def test_hotspots_count_trip_poi_pairs(located, poi_index):
    sunday = geo.hotspots(located, poi_index, sunday=True).collect()
    assert [(r["grid_cell"], r["n"], r["pois"]) for r in sunday] == [
        (CELL_A, 6, ["Cafe", "Station (1,2)"])]
    trips = geo.hotspots(located, poi_index, sunday=True, count="trips").collect()
    assert [(r["grid_cell"], r["n_trips"]) for r in trips] == [(CELL_A, 2)]
    morning = geo.hotspots(located, poi_index, sunday=True, clock=24).collect()
    assert [(r["grid_cell"], r["n"]) for r in morning] == [(CELL_A, 3)]
    weekday = geo.hotspots(located, poi_index, sunday=False).collect()
    assert [(r["grid_cell"], r["n"], r["pois"]) for r in weekday] == [(CELL_B, 1, ["Park"])]


def test_cell_hours_baseline_and_surges(located, poi_index):
    cell_hours = geo.cell_hour_dropoffs(located, poi_index)
    got = {(r["grid_cell"], r["dropoff_date"].day, r["hour"]): r["n"] for r in cell_hours.collect()}
    assert got == {(CELL_A, 6, 11): 3, (CELL_A, 6, 23): 3, (CELL_B, 6, 11): 1, (CELL_B, 5, 11): 1}
    base = {(r["dropoff_date"].day, r["hour"]): r["avg_n"]
            for r in geo.hourly_baseline(cell_hours).collect()}
    assert base == {(6, 11): 2.0, (6, 23): 3.0, (5, 11): 1.0}
    surges = geo.dropoff_surges(cell_hours, 20).collect()
    assert [r["ratio"] for r in surges] == [1.5, 1.0, 1.0, 0.5]
    assert [r["rank"] for r in surges] == [1, 2, 3, 4]


def test_ratios_average_one_per_date_hour(spark):
    counts = [("c1", 5), ("c2", 4), ("c3", 2), ("c4", 1)]
    cell_hours = spark.createDataFrame(
        [(c, dt.date(2013, 1, 6), 11, n, ["x"]) for c, n in counts],
        "grid_cell string, dropoff_date date, hour int, n bigint, pois array<string>")
    ratios = [r["ratio"] for r in geo.dropoff_surges(cell_hours, 20).collect()]
    assert ratios == pytest.approx([5 / 3, 4 / 3, 2 / 3, 1 / 3])


def test_quarantine_reasons(spark):
    rows = [(1, " "), (2, "medallion, hack_license"), (3, "a,b"),
            (4, ",".join(["x"] * 8 + ["1d", "2"] + ["y"] * 7)),
            (5, ",".join(["x"] * 8 + ["0", "2"] + ["y"] * 7)),
            (6, ",".join(["x"] * 8 + ["-73.9", "40.7"] + ["y"] * 7))]
    lines = spark.createDataFrame([(i, "f", i, s) for i, s in rows],
                                  "line_id bigint, source_file string, line_no bigint, line string")
    reasons = as_dict(trip_lines.trip_line_quarantine(lines), "line_id", "reason")
    assert reasons == {1: "blank", 2: "header", 3: "field_count", 4: "bad_dropoff", 5: "zero_dropoff"}


# Two made-up wiki pages.
CORPUS = ['<doc id="1" title="Cars">The car, and the café.</doc>',
          '<doc id="2" title="Time">Time and time-again: 42 the</doc>']


@pytest.fixture()
def corpus(spark):
    return spark.createDataFrame([(i + 1, "wiki", s) for i, s in enumerate(CORPUS)],
                                 "line_id bigint, file_name string, line string")


def test_vocabulary_ranks(spark, corpus):
    vocab = text.vocabulary(text.word_counts(corpus), 5000)
    words = [r["word"] for r in vocab.orderBy("position").collect()]
    assert words == ["AND", "DOC", "ID", "CAFDOC", "CAR", "THE", "THEDOC", "TIMEAGAIN",
                     "TITLECARSTHE", "TITLETIMETIME"]
    probes = as_dict(text.word_positions(vocab, text.probe_frame(spark)), "probe", "position")
    assert probes == {"during": -1, "and": 0, "time": -1, "protein": -1, "car": 4}


def test_word_counts_sum_to_tokens(corpus):
    total = text.word_counts(corpus).agg(F.sum("n")).first()[0]
    assert total == text.tokenize_corpus(corpus).count() == 13


def test_split_pages(corpus):
    pages = text.split_pages(corpus, 10).collect()
    assert len(pages) == 2
    assert pages[0]["page"] == "1  title  Cars  The car  and the caf    doc"
    assert (pages[0]["order_no"], pages[0]["piece_no"]) == (1, 1)


# Made-up relay lines; the first number is the arrival second after 2024-01-01 00:00:00.
RELAY = [(1, "user_name_fc:ann<===>100||data||"), (25, "user_name_fc:ann<===>50||more data||"),
         (30, "user_name_fc:bob<===>7||data, line one"), (30, "line two||"),
         (31, "user_name_fc:cy<===>||data||")]
START = dt.datetime(2024, 1, 1)


@pytest.fixture()
def records(spark):
    rows = [(i, START + dt.timedelta(seconds=s), line) for i, (s, line) in enumerate(RELAY)]
    lines = spark.createDataFrame(rows, "seq bigint, received_at timestamp_ntz, line string")
    return posts.parse_post_lines(lines)


def test_parse_post_lines(records):
    assert sorted((r["screen_name"], r["followers"]) for r in records.collect()) == [
        ("ann", 50), ("ann", 100), ("bob", 7)]


def test_windowed_and_running_reach(records):
    end40 = START + dt.timedelta(seconds=40)
    windows = reach.windowed_reach(records).filter(F.col("window_end") == end40)
    assert as_dict(windows, "screen_name", "reach") == {"ann": 150, "bob": 7}
    at = lambda s: as_dict(reach.running_reach_as_of(records, START + dt.timedelta(seconds=s)),
                           "screen_name", "total")
    assert at(20) == {"ann": 100}
    assert at(40) == {"ann": 250, "bob": 7}
    assert at(320) == at(400) == {"ann": 2250, "bob": 105}
    assert as_dict(reach.running_reach(records), "screen_name", "total") == {"ann": 2250, "bob": 105}
    assert as_dict(reach.running_reach(records, accumulate="posts"), "screen_name", "total") == {
        "ann": 150, "bob": 7}


def test_leaderboard_history_equals_brute_force(records):
    history = reach.leaderboard_history(records, k=20).collect()
    by_slide = {}
    for r in history:
        by_slide.setdefault(r["slide_end"], []).append((r["rank"], r["screen_name"], r["total"]))
    assert min(by_slide) == START + dt.timedelta(seconds=20)
    assert max(by_slide) == START + dt.timedelta(seconds=320)
    for slide, board in by_slide.items():
        totals = as_dict(reach.running_reach_as_of(records, slide), "screen_name", "total")
        expected = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
        assert sorted(board) == [(i + 1, n, t) for i, (n, t) in enumerate(expected)]


def test_leaderboard_churn(spark):
    # Made-up boards of two seats over four slides: cy enters at the second slide and
    # pushes bo out; the fourth slide repeats the third.
    at = lambda s: START + dt.timedelta(seconds=s)
    boards = spark.createDataFrame(
        [(at(20), "ann"), (at(20), "bo"), (at(40), "ann"), (at(40), "cy"),
         (at(60), "cy"), (at(60), "bo"), (at(80), "cy"), (at(80), "bo")],
        "slide_end timestamp_ntz, screen_name string")
    rows = {r["slide_end"]: (r["n_entered"], r["n_exited"], r["entered"], r["exited"])
            for r in reach.leaderboard_churn(boards).collect()}
    assert rows == {
        at(20): (2, 0, ["ann", "bo"], []),
        at(40): (1, 1, ["cy"], ["bo"]),
        at(60): (1, 1, ["bo"], ["ann"]),
        at(80): (0, 0, [], []),
    }


def test_repeat_rows_and_follower_drift(spark):
    # Made-up rows: one trip stored three times, nulls matching nulls.
    trips = spark.createDataFrame(
        [("M1", "H1", None), ("M1", "H1", None), ("M1", "H1", None), ("M1", "H2", 1.0),
         ("M2", "H3", 2.0)], "medallion string, hack_license string, trip_distance double")
    got = {r["medallion"]: tuple(r)[1:] for r in fleet.repeat_rows_per_taxi(trips).collect()}
    assert got == {"M1": (4, 2, 2, 50.0), "M2": (1, 1, 0, 0.0)}
    posted = spark.createDataFrame(
        [(3, at_s(5), "ann", 120), (1, at_s(5), "ann", 100), (2, at_s(9), "ann", 90),
         (4, at_s(1), "bo", 7)],
        "msg_id bigint, received_at timestamp_ntz, screen_name string, followers bigint")
    drift = {r["screen_name"]: tuple(r)[1:] for r in posts.follower_drift(posted).collect()}
    assert drift == {"ann": (3, 90, 120, 30, 100, 90, -10), "bo": (1, 7, 7, 0, 7, 7, 0)}


def at_s(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_views_answer_spark_sql(spark, data_root):
    from meterline.operators import cleaning
    from meterline.sources.tables import read_taxi_trips, register_views, table_path

    data_dir = f"{data_root}/sf0.001"
    trips = read_taxi_trips(spark, table_path(data_dir, "taxi_trips"))
    register_views(spark, data_dir, ["taxi_trips"], located=cleaning.located_dropoffs(trips))
    by_sql = spark.sql(
        "SELECT medallion, count(*) AS n FROM located WHERE dayofweek(dropoff_datetime) = 1 "
        "GROUP BY medallion").collect()
    by_frame = (cleaning.located_dropoffs(trips)
                .filter(F.dayofweek("dropoff_datetime") == 1).groupBy("medallion").count())
    assert sorted(map(tuple, by_sql)) == sorted(map(tuple, by_frame.collect()))
    assert spark.sql("SELECT count(*) FROM taxi_trips").first()[0] == trips.count()


@pytest.mark.parametrize("key_level", [0, 2, 10])
def test_top_k_timeline_equals_brute_force(spark, key_level):
    import random

    from meterline.operators.ranking import top_k_timeline

    # Made-up changes: repeated steps per key, negative deltas, steps before the span and
    # after it, and values already in effect at its start.
    rng = random.Random(7)
    keys = [f"k{i}" for i in range(9)]
    changes = [(rng.choice(keys), rng.randint(-3, 45), rng.randint(-5, 9)) for _ in range(120)]
    base = [(k, rng.randint(0, 6)) for k in keys[:4]]
    step_from, step_to, k = 3, 40, 4
    got = {}
    frame = spark.createDataFrame(changes, "key string, step long, delta long")
    base_frame = spark.createDataFrame(base, "key string, value long")
    for r in top_k_timeline(frame, "key", step_from, step_to, k, base=base_frame, key_level=key_level).collect():
        got.setdefault(r["step"], []).append((r["rank"], r["key"], r["value"]))
    for step in range(step_from, step_to + 1):
        totals = dict(base)
        for key, at, delta in changes:
            if at <= step:
                totals[key] = totals.get(key, 0) + delta
        best = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        assert sorted(got.get(step, [])) == [(i + 1, key, v) for i, (key, v) in enumerate(best)]


def test_speed_outliers(spark):
    # Made-up trips: 10 miles in 3 minutes (200 mph), 2 miles in 10 minutes (12 mph), an
    # untimed trip, one without a distance, and a taxi with no timed trip at all.
    trips = spark.createDataFrame(
        [("M1", 180.0, 10.0), ("M1", 600.0, 2.0), ("M1", 0.0, 5.0), ("M1", 60.0, None),
         ("M2", 0.0, 1.0)],
        "medallion string, trip_time_in_secs double, trip_distance double")
    got = {r["medallion"]: tuple(r)[1:] for r in fleet.speed_outliers(trips, 100.0).collect()}
    assert got == {"M1": (4, 2, 1, 50.0, 200.0), "M2": (1, 0, 0, None, None)}


def test_pages_run_over_lines_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(pages, "_BLOCK_LINES", 2)
    lines = ["lost", '<doc id="1" title="a', 'b">one</doc> lost <doc id="2">', "two", "", "more", "two", "x", 'y<doc id="3"',
             "url>", "three</doc>", "lost", '<doc id="1">again', '<doc id="x">still</doc>', '<doc id="4"></doc>']
    frame = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)] + [(99, "g", "lost")],
                                  "line_id long, file_name string, line string")
    found = {}
    for row in pages.page_pieces(frame).collect():
        found.setdefault(row.page_id, []).extend(row.piece.split())
    assert {page: sorted(words) for page, words in found.items()} == {
        "1": ["<doc", "again", 'id="x">still', "one"], "2": ["more", "two", "two", "x", "y"], "3": ["three"], "4": []}
