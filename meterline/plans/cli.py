"""Command-line entry points for the whole jobs.

    python -m meterline.plans.cli hourly-gps-errors TRIP_LINES OUT
    python -m meterline.plans.cli taxi-gps-errors TRIP_LINES OUT
    python -m meterline.plans.cli driver-earnings TRIP_LINES OUT
    python -m meterline.plans.cli drivers-per-taxi TRIP_LINES
    python -m meterline.plans.cli weekly-hotspots TRIP_LINES POIS OUT
    python -m meterline.plans.cli dropoff-surges TRIP_LINES POIS OUT
    python -m meterline.plans.cli vocabulary CORPUS OUT
    python -m meterline.plans.cli capture-posts POST_FEED OUT
    python -m meterline.plans.cli reach-leaderboard RELAY_LINES OUT
    python -m meterline.plans.cli keyword-boards POST_FEED OUT
    python -m meterline.plans.cli repair-positions TRIP_LINES OUT
    python -m meterline.plans.cli shift-log TRIP_LINES OUT
    python -m meterline.plans.cli related-pages CORPUS OUT
    python -m meterline.plans.cli find-phrases CORPUS OUT PHRASE...

Inputs are Parquet tables or plain text files (``.csv``, ``.txt``, optionally ``.bz2``).
The streaming jobs on posts, relay lines and shifts end with their input; with ``--seconds`` they
keep running for so long and take in what arrives.
Submit with ``spark-submit -m`` style packaging or run directly with a local master.
"""

from __future__ import annotations

import argparse

from meterline.operators.pages import find_phrases
from meterline.plans import jobs
from meterline.session import build_session
from meterline.streaming import posts, reach, shifts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterline")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, args in [
        ("hourly-gps-errors", ["trip_lines", "out"]),
        ("taxi-gps-errors", ["trip_lines", "out"]),
        ("driver-earnings", ["trip_lines", "out"]),
        ("drivers-per-taxi", ["trip_lines"]),
        ("weekly-hotspots", ["trip_lines", "pois", "out"]),
        ("dropoff-surges", ["trip_lines", "pois", "out"]),
        ("vocabulary", ["corpus", "out"]),
        ("capture-posts", ["post_feed", "out"]),
        ("reach-leaderboard", ["relay_lines", "out"]),
        ("keyword-boards", ["post_feed", "out"]),
        ("repair-positions", ["trip_lines", "out"]),
        ("shift-log", ["trip_lines", "out"]),
        ("related-pages", ["corpus", "out"]),
        ("find-phrases", ["corpus", "out"]),
    ]:
        p = sub.add_parser(name)
        for arg in args:
            p.add_argument(arg)
        if name in ("capture-posts", "reach-leaderboard", "keyword-boards", "shift-log"):
            p.add_argument("--seconds", type=float, help="keep running for so long; without it, stop at the end of input")
        if name == "find-phrases":
            p.add_argument("phrases", nargs="+")
    ns = parser.parse_args(argv)
    spark = build_session(master=ns.master)
    if ns.job == "hourly-gps-errors":
        jobs.hourly_gps_errors(spark, ns.trip_lines, ns.out).show(24)
    elif ns.job == "taxi-gps-errors":
        jobs.taxi_gps_errors(spark, ns.trip_lines, ns.out).show()
    elif ns.job == "driver-earnings":
        jobs.driver_earnings(spark, ns.trip_lines, ns.out).show()
    elif ns.job == "drivers-per-taxi":
        jobs.top_taxis_by_drivers(spark, ns.trip_lines)
    elif ns.job == "weekly-hotspots":
        jobs.weekly_hotspots(spark, ns.trip_lines, ns.pois, ns.out).show(40, truncate=False)
    elif ns.job == "dropoff-surges":
        jobs.dropoff_surges(spark, ns.trip_lines, ns.pois, ns.out).show(truncate=False)
    elif ns.job == "vocabulary":
        jobs.vocabulary_probes(spark, ns.corpus, ns.out).show()
    elif ns.job == "capture-posts":
        if ns.seconds:
            posts.run_capture(posts.feed_stream(spark, ns.post_feed), ns.out, ns.seconds, ["data"])
            posts.read_posts(spark, ns.out).show()
        else:
            posts.capture_keyword_posts(spark, ns.post_feed, ns.out).show()
    elif ns.job == "keyword-boards":
        feed = posts.feed_stream(spark, ns.post_feed)
        if ns.seconds:
            reach.run_keyword_boards(feed, ns.out, ns.seconds)
        else:
            reach.ReachStream(reach.keyword_records(feed), ns.out, boards=20, show=20).finish()
    elif ns.job == "repair-positions":
        jobs.repair_positions(spark, ns.trip_lines, ns.out).show()
    elif ns.job == "shift-log":
        shifts.run_shift_log(shifts.line_stream(spark, ns.trip_lines), ns.out, ns.seconds).show()
    elif ns.job == "related-pages":
        jobs.find_related_pages(spark, ns.corpus, ns.out).show()
    elif ns.job == "find-phrases":
        find_phrases(jobs.index_phrases(spark, ns.corpus, ns.out), ns.phrases).show(truncate=False)
    elif ns.job == "reach-leaderboard":
        if ns.seconds:
            reach.run_live(reach.relay_stream(spark, ns.relay_lines), ns.out, ns.seconds)
        else:
            reach.consume(spark, ns.relay_lines, ns.out, show=20)


if __name__ == "__main__":
    main()
