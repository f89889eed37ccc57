"""Streams fed from files: restart without loss or repeats, and equality with batch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meterline.operators import posts, reach
from meterline.sources.tables import read_relay_lines, table_path
from meterline.streaming import reach as reach_streams


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def relay_lines(spark, data_root):
    return read_relay_lines(spark, table_path(os.path.join(data_root, "sf0.001"), "relay_lines"))


def in_stretches(relay, folder, names):
    """Write the lines as one file per stretch of time, in the order of ``names``."""
    clock = F.hour("received_at") * 3600 + F.minute("received_at") * 60 + F.second("received_at")
    stretch = F.least(F.greatest(F.floor((clock - 9 * 3600) / 3000), F.lit(0)), F.lit(len(names) - 1))
    for i, name in enumerate(names):
        relay.where(stretch == i).coalesce(1).write.parquet(f"{folder}/part-{name:02d}")


def test_late_files_and_stops_change_no_result(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(reach_streams, "MERGE_EVERY", 2)
    relay = relay_lines(spark, data_root)
    in_stretches(relay, f"{scratch}/all", [0, 5, 3, 1, 6, 4, 7, 2])
    out = f"{scratch}/out"
    for i in (0, 1):  # the second half of the files arrives after a stop
        for name in range(4 * i, 4 * i + 4):
            spark.read.parquet(f"{scratch}/all/part-{name:02d}").coalesce(1).write.parquet(f"{scratch}/src/part-{name:02d}")
        reach_streams.consume(spark, f"{scratch}/src/*", out, max_files=1, boards=20, windows=True)
    records = posts.parse_post_lines(relay)
    assert same_rows(reach_streams.read_totals(spark, out), reach.running_reach(records))
    assert same_rows(reach_streams.read_boards(spark, out), reach.leaderboard_history(records, 20))
    windows = reach_streams.read_windows(spark, out)
    assert windows.count() == windows.select("window_start", "screen_name").distinct().count()
    assert reach_streams.read_late_sums(spark, out).count() > 0
    assert same_rows(reach_streams.read_exact_windows(spark, out), reach.windowed_reach(records))


def test_boards_and_windows_appear_while_the_stream_runs(spark, data_root, scratch):
    relay = relay_lines(spark, data_root)
    records = posts.parse_post_lines(relay)
    tables = reach_streams.ReachTables(spark, scratch)
    for batch, hours in enumerate([(0, 11), (11, 13)]):
        inside = F.hour("received_at").between(hours[0], hours[1] - 1)
        tables.add(records.where(inside), batch)
        for _ in range(2):  # a repeated batch publishes the same again
            tables.publish_boards(2 * batch, 20)
            tables.emit_windows(2 * batch)
        boards, windows = reach_streams.read_boards(spark, scratch), reach_streams.read_windows(spark, scratch)
        reached, newest = boards.agg(F.max("slide_end")).first()[0], records.where(F.hour("received_at") < hours[1]).agg(F.max("received_at")).first()[0]
        assert reached <= newest < reached + dt.timedelta(seconds=20)
        board = boards.where(F.col("slide_end") == F.lit(reached)).drop("slide_end")
        assert same_rows(board, reach.reach_leaderboard(reach.running_reach_as_of(records, reached)))
        assert same_rows(windows, reach.windowed_reach(records).where(F.col("window_end") <= F.lit(reached)))


def test_state_of_an_author_stops_growing(spark, scratch):
    start = dt.datetime(2019, 10, 7)
    rows = [("a", 1, start + dt.timedelta(minutes=m)) for m in range(0, 1200, 2)]
    tables = reach_streams.ReachTables(spark, scratch)
    sizes = []
    for batch in range(4):
        part = rows[150 * batch:150 * batch + 150]
        tables.add(spark.createDataFrame(part, "screen_name string, followers long, received_at timestamp_ntz"), batch)
        tables.merge(batch)
        sizes.append(tables.states.read(only=batch).count())
    assert sizes == [32, 32, 32, 32]
    assert reach_streams.read_totals(spark, scratch).first()["total"] == 15 * len(rows)


def test_live_run_stops_in_time_and_resumes(spark, data_root, scratch, capsys):
    relay_lines(spark, data_root).write.parquet(f"{scratch}/src/part-1")
    for _ in range(2):
        reach_streams.run_live(reach_streams.relay_stream(spark, f"{scratch}/src/*"), scratch, 12, "1 second", show=3)
    assert "rank" in capsys.readouterr().out
    records = posts.parse_post_lines(relay_lines(spark, data_root))
    assert same_rows(reach_streams.read_totals(spark, scratch), reach.running_reach(records))


def test_repeated_batch_counts_once(spark, scratch):
    rows = [(dt.datetime(2019, 10, 7, 0, m), name, n) for m, name, n in [(0, "a", 5), (1, "b", 1), (2, "a", 2), (3, "c", 4)]]
    windows = spark.createDataFrame(rows, "window_end timestamp_ntz, screen_name string, reach long")
    for _ in range(2):
        totals = reach_streams.merge_windows(spark, windows, scratch)
        assert {r["screen_name"]: r["total"] for r in totals.collect()} == {"a": 7, "b": 1, "c": 4}
