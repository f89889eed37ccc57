"""Drop-off grid queries over the ``taxi_trips`` and ``poi_places`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import drilldown, geo, nearest
from meterline.session import new_run_dir
from meterline.sources.sinks import write_lines, write_table
from meterline.sources.tables import read_poi_places, read_taxi_trips, table_path


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_taxi_trips(spark, table_path(data_dir, "taxi_trips"))


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.poi_cell_index(read_poi_places(spark, table_path(data_dir, "poi_places")))


def poi_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI rows and distinct names per 3-decimal grid cell."""
    return _index(spark, data_dir)


def dropoff_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located drop-off snapped to its grid cell."""
    return geo.dropoff_grid_cells(_trips(spark, data_dir))


def occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 2-decimal cells with a drop-off."""
    return geo.occupied_cells(_trips(spark, data_dir), 2)


def occupied_cells_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 1-decimal cells with a drop-off."""
    return geo.occupied_cells(_trips(spark, data_dir), 1)


def cell_hour_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs x POI rows per cell, date and hour."""
    return geo.cell_hour_dropoffs(_trips(spark, data_dir), _index(spark, data_dir))


def cell_hour_trip_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """True drop-offs and POI rows per cell, date and hour."""
    return geo.cell_hour_trip_dropoffs(_trips(spark, data_dir), _index(spark, data_dir))


def cell_clock_hour_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per cell, date and 12-hour clock hour."""
    return geo.cell_clock_dropoffs(_trips(spark, data_dir), _index(spark, data_dir), "hour")


def cell_clock_minute_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per cell, date and 12-hour clock minute."""
    return geo.cell_clock_dropoffs(_trips(spark, data_dir), _index(spark, data_dir), "minute")


def hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cell-hour count per date and hour."""
    return geo.hourly_baseline(cell_hour_dropoffs(spark, data_dir))


def dropoff_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 cell-hours relative to their date-hour mean."""
    return geo.dropoff_surges(cell_hour_dropoffs(spark, data_dir), 20, "date_hour")


def surges_vs_cell_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 cell-hours relative to the cell's own mean that day."""
    return geo.dropoff_surges(cell_hour_dropoffs(spark, data_dir), 20, "cell_day")


def busiest_cell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 cell-hours by raw count."""
    return geo.busiest_cell_hours(cell_hour_dropoffs(spark, data_dir), 20)


def hotspots_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 POI cells on Sundays at 11:30 (12-hour clock)."""
    return geo.hotspots(_trips(spark, data_dir), _index(spark, data_dir), sunday=True)


def hotspots_non_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 POI cells Monday to Saturday at 11:30 (12-hour clock)."""
    return geo.hotspots(_trips(spark, data_dir), _index(spark, data_dir), sunday=False)


def hotspots_sunday_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday 11:30 hotspots ranked by true drop-offs."""
    return geo.hotspots(_trips(spark, data_dir), _index(spark, data_dir), sunday=True,
                        count="trips")


def hotspots_sunday_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday hotspots at 11:30 in the morning only."""
    return geo.hotspots(_trips(spark, data_dir), _index(spark, data_dir), sunday=True, clock=24)


def hotspot_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspot report lines, written to ``Sunday/`` and ``Weekday/`` and returned."""
    out = new_run_dir(spark, "hotspot-report")
    write_table(geo.weekly_hotspots(_trips(spark, data_dir), _index(spark, data_dir)),
                f"{out}/table")
    lines = geo.hotspot_report_lines(spark.read.parquet(f"{out}/table"))
    for group in ("Sunday", "Weekday"):
        write_lines(lines.filter(F.col("day_group") == group), "line", f"{out}/{group}")
    return lines


def surge_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge report lines, written as text and returned."""
    out = new_run_dir(spark, "surge-report")
    write_table(dropoff_surges(spark, data_dir), f"{out}/table")
    lines = geo.surge_report_lines(spark.read.parquet(f"{out}/table"))
    write_lines(lines, "line", f"{out}/report")
    return lines


def cell_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle-hour runs inside each POI cell's active span of drop-offs."""
    return geo.cell_hour_gaps(geo.cell_hour_dropoffs(_trips(spark, data_dir), _index(spark, data_dir)))


def surge_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours each of the 20 top surges stays above its date-hour mean."""
    return geo.surge_persistence(
        geo.cell_hour_dropoffs(_trips(spark, data_dir), _index(spark, data_dir)), 20)


def poi_category_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per POI category, date and hour, each trip once per category in its cell."""
    pois = read_poi_places(spark, table_path(data_dir, "poi_places"))
    return geo.category_dropoffs(_trips(spark, data_dir), pois)



def nearest_poi_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest place of every drop-off cell that has none itself."""
    cells = nearest.cells_without_poi(_trips(spark, data_dir), _index(spark, data_dir))
    return nearest.nearest_places(cells, read_poi_places(spark, table_path(data_dir, "poi_places")))


def dropoff_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs and taxis at every level of place and time."""
    return drilldown.dropoff_drilldown(_trips(spark, data_dir))
