"""The whole jobs run over a folder of tables, writing under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.pages import find_phrases
from meterline.plans import jobs
from meterline.session import new_run_dir
from meterline.sources.tables import read_taxi_trips, table_path

#: Phrases that the corpus job looks for.
PHRASES = ["during the", "time and", "the car", "protein and", "the the"]


def hourly_gps_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS failures per pickup hour from raw trip lines."""
    return jobs.hourly_gps_errors(spark, table_path(data_dir, "trip_lines"),
                                  new_run_dir(spark, "hourly-gps-errors"))


def taxi_gps_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five worst GPS taxis from raw trip lines."""
    return jobs.taxi_gps_errors(spark, table_path(data_dir, "trip_lines"),
                                new_run_dir(spark, "taxi-gps-errors"))


def driver_earnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-earning drivers from raw trip lines."""
    return jobs.driver_earnings(spark, table_path(data_dir, "trip_lines"),
                                new_run_dir(spark, "driver-earnings"))


def drivers_per_taxi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taxis with the most drivers from complete raw trip lines."""
    return jobs.top_taxis_by_drivers(spark, table_path(data_dir, "trip_lines"))


def weekly_hotspot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday and weekday hotspots from raw trip lines and POIs."""
    return jobs.weekly_hotspots(spark, table_path(data_dir, "trip_lines"),
                                table_path(data_dir, "poi_places"),
                                new_run_dir(spark, "weekly-hotspots"))


def dropoff_surge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top surges from raw trip lines and POIs."""
    return jobs.dropoff_surges(spark, table_path(data_dir, "trip_lines"),
                               table_path(data_dir, "poi_places"),
                               new_run_dir(spark, "dropoff-surges"))


def cell_hour_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hourly drop-offs of POI cells from raw trip lines, as report lines in date order."""
    return jobs.cell_hour_export(spark, table_path(data_dir, "trip_lines"), table_path(data_dir, "poi_places"),
                                 new_run_dir(spark, "cell-hour-export"))


def vocabulary_probe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe-word ranks from the corpus, with the vocabulary written as a table."""
    return jobs.vocabulary_probes(spark, table_path(data_dir, "corpus_lines"),
                                  new_run_dir(spark, "vocabulary"))


def page_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each page of the corpus apart."""
    return jobs.page_keywords(spark, table_path(data_dir, "corpus_lines"), new_run_dir(spark, "page-keywords"))


def related_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pages most alike to each page of the corpus, as further reading."""
    return jobs.find_related_pages(spark, table_path(data_dir, "corpus_lines"), new_run_dir(spark, "related-pages"))


def phrase_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page of the corpus holds each of five phrases, from an index of all its words."""
    return find_phrases(jobs.index_phrases(spark, table_path(data_dir, "corpus_lines"), new_run_dir(spark, "phrases")), PHRASES)


def driver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated drivers of each week who drive in each later week, from daily summaries."""
    out_dir = new_run_dir(spark, "driver-days")
    jobs.add_driver_days(read_taxi_trips(spark, table_path(data_dir, "taxi_trips")), out_dir)
    return jobs.driver_retention(spark, out_dir)


def trip_file_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of every file of raw trip lines, loaded into a typed trip table."""
    return jobs.load_trip_files(spark, table_path(data_dir, "trip_lines"), new_run_dir(spark, "trip-load"))


def trip_position_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip positions from raw lines, with GPS gaps filled from neighbouring trips."""
    return jobs.repair_positions(spark, table_path(data_dir, "trip_lines"), new_run_dir(spark, "trip-positions"))
