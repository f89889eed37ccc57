"""Plain text files and folders as input, and the order of written report files."""

from __future__ import annotations

import bz2
import os

from meterline.plans import jobs
from meterline.sources.tables import read_corpus_lines, read_trip_lines, table_path


def write(path, text):
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_line_ids_follow_file_names_and_lines(spark, scratch):
    folder = f"{scratch}/dump"
    os.mkdir(folder)
    # The second file is the largest, which Spark reads first.
    write(f"{folder}/a part.txt", "a0\na1\n\na3\n")
    write(f"{folder}/b.txt", "".join(f"b{i}\n" for i in range(5000)))
    with bz2.open(f"{folder}/c.txt.bz2", "wt") as file:
        file.write("c0\nc1\n")
    expected = ["a0", "a1", "", "a3", *[f"b{i}" for i in range(5000)], "c0", "c1"]
    rows = read_corpus_lines(spark, folder).orderBy("line_id").collect()
    assert [r.line for r in rows] == expected
    assert len({r.line_id for r in rows}) == len(expected)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # many blocks a file
    try:
        assert [r.line for r in read_trip_lines(spark, folder).orderBy("line_id").collect()] == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_a_parquet_folder_needs_no_extension(spark, scratch):
    spark.createDataFrame([(1, "f", "x")], "line_id long, file_name string, line string").write.parquet(f"{scratch}/lines")
    assert [tuple(r) for r in read_corpus_lines(spark, f"{scratch}/lines").collect()] == [(1, "f", "x")]


def test_exported_files_are_in_order(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = jobs.cell_hour_export(spark, table_path(data_dir, "trip_lines"), table_path(data_dir, "poi_places"),
                                 f"{scratch}/out").orderBy("order_no").collect()
    assert rows and [r.order_no for r in rows] == list(range(1, len(rows) + 1))
    written = []
    for name in sorted(os.listdir(f"{scratch}/out/report")):
        if name.startswith("part-"):
            with open(f"{scratch}/out/report/{name}", encoding="utf-8") as file:
                written += file.read().split("\n")[:-1]
    assert written == [r.line for r in rows]


def test_trip_files_load_once(spark, scratch):
    row = "T{0},D,2019-10-0{0} 07:00:00,2019-10-0{0} 07:10:00,600,1.5,-73.9,40.7,-73.9,40.8,CSH,5,0,0.5,0,0,{1}"
    os.mkdir(f"{scratch}/in")

    def add(name, *lines):
        with bz2.open(f"{scratch}/in/{name}", "wt") as file:
            file.write("\n".join(lines) + "\n")

    add("a.csv.bz2", "medallion,hack_license", row.format(1, "5.50"), row.format(2, "x"), "short,line", "")
    for _ in range(2):
        totals = jobs.load_trip_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
        assert [tuple(r)[:5] for r in totals] == [("a.csv.bz2", 5, 2, 1, 2)]
    add("b.csv.bz2", "short")
    totals = {r.source_file: r for r in jobs.load_trip_files(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert (str(totals["a.csv.bz2"].total_amount), str(totals["b.csv.bz2"].total_amount)) == ("5.50", "0.00")
    trips = jobs.read_loaded_trips(spark, f"{scratch}/out")
    assert sorted(r.medallion for r in trips.collect()) == ["T1", "T2"]
