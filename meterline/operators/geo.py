"""Drop-off grid analytics: POI index, cell-hour counts, hotspots and surges.

Cells are points snapped to the nearest node of a 3-decimal (about 100 m) grid. Busy
cells are very unequal, so trips are always counted per cell (and hour) *before* they
meet the POI index: the join then sees one row per cell-hour instead of one per trip,
removing both the trip x POI fan-out and the skew of busy cells. The count of
trip-POI row pairs that a join-then-count would give is recovered exactly as
``n_trips * n_poi_rows``. The POI index is itself aggregated per cell; Spark
broadcasts it only while its size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numbers import round_half_up, shortest_text
from meterline.operators.cleaning import located_dropoffs
from meterline.operators.ranking import top_k, top_k_per_group

CELL_KEYS = ["cell_lat", "cell_lon"]


def grid_label(first: Column, second: Column) -> Column:
    """``first_second`` with each number in shortest decimal form (``40.75_-73.995``)."""
    return F.concat(shortest_text(first), F.lit("_"), shortest_text(second))


def with_grid_cell(df: DataFrame, lat: str, lon: str, precision: int = 3) -> DataFrame:
    """Add ``cell_lat``, ``cell_lon`` (rounded half away from zero) and ``grid_cell``."""
    return (df.withColumn("cell_lat", round_half_up(F.col(lat), precision))
              .withColumn("cell_lon", round_half_up(F.col(lon), precision))
              .withColumn("grid_cell", grid_label(F.col("cell_lat"), F.col("cell_lon"))))


def poi_cell_index(pois: DataFrame, precision: int = 3) -> DataFrame:
    """Per grid cell: the number of POI rows and the sorted distinct POI names."""
    located = pois.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = located.select(round_half_up(F.col("lat"), precision).alias("cell_lat"),
                           round_half_up(F.col("lon"), precision).alias("cell_lon"), "poi")
    index = cells.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("n_poi_rows"),
        F.array_sort(F.collect_set("poi")).alias("pois"),
    )
    return index.select(grid_label(F.col("cell_lat"), F.col("cell_lon")).alias("grid_cell"),
                        *CELL_KEYS, "n_poi_rows", "pois")


def dropoff_grid_cells(trips: DataFrame, precision: int = 3) -> DataFrame:
    """Every located drop-off with its grid cell."""
    cells = with_grid_cell(located_dropoffs(trips), "dropoff_latitude", "dropoff_longitude",
                           precision)
    return cells.select("medallion", "dropoff_datetime", "cell_lat", "cell_lon", "grid_cell")


def occupied_cells(trips: DataFrame, precision: int = 2) -> DataFrame:
    """Distinct coarse cells with at least one drop-off, keyed longitude first."""
    located = located_dropoffs(trips)
    cells = located.select(round_half_up(F.col("dropoff_longitude"), precision).alias("cell_lon"),
                           round_half_up(F.col("dropoff_latitude"), precision).alias("cell_lat"))
    distinct = cells.distinct()
    return distinct.select(grid_label(F.col("cell_lon"), F.col("cell_lat")).alias("grid_cell"),
                           "cell_lon", "cell_lat")


def _timed_dropoff_cells(trips: DataFrame, precision: int = 3) -> DataFrame:
    located = located_dropoffs(trips).filter(F.col("dropoff_datetime").isNotNull())
    return located.select(
        "dropoff_datetime",
        round_half_up(F.col("dropoff_latitude"), precision).alias("cell_lat"),
        round_half_up(F.col("dropoff_longitude"), precision).alias("cell_lon"),
    )


def _with_pois(counts: DataFrame, index: DataFrame) -> DataFrame:
    """Inner join of per-cell counts to the POI index; cells without a POI vanish."""
    return counts.join(index, CELL_KEYS, "inner")


def cell_trip_counts(trips: DataFrame, index: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Trips per POI-bearing cell and the extra ``keys`` computed from ``dropoff_datetime``.

    Returns ``grid_cell, <keys>, n_trips, n_poi_rows, n, pois`` with ``n`` the number of
    trip-POI row pairs.
    """
    cells = _timed_dropoff_cells(trips)
    grouped = cells.groupBy(*CELL_KEYS, *[expr.alias(name) for name, expr in keys.items()])
    counts = grouped.agg(F.count(F.lit(1)).alias("n_trips"))
    joined = _with_pois(counts, index)
    return joined.select(
        "grid_cell", *keys.keys(), "n_trips", "n_poi_rows",
        (F.col("n_trips") * F.col("n_poi_rows")).alias("n"), "pois",
    )


def _day_hour_keys() -> dict[str, Column]:
    return {"dropoff_date": F.to_date("dropoff_datetime"),
            "hour": F.hour("dropoff_datetime")}


def cell_hour_dropoffs(trips: DataFrame, pois_index: DataFrame) -> DataFrame:
    """Drop-offs per POI-bearing cell, calendar date and hour; ``n`` counts trip-POI pairs."""
    rows = cell_trip_counts(trips, pois_index, _day_hour_keys())
    return rows.select("grid_cell", "dropoff_date", "hour", "n", "pois")


def cell_hour_trip_dropoffs(trips: DataFrame, pois_index: DataFrame) -> DataFrame:
    """As :func:`cell_hour_dropoffs` with true trip counts and POI rows kept apart."""
    rows = cell_trip_counts(trips, pois_index, _day_hour_keys())
    return rows.select("grid_cell", "dropoff_date", "hour", "n_trips", "n_poi_rows", "pois")


def cell_clock_dropoffs(trips: DataFrame, pois_index: DataFrame, grain: str = "hour") -> DataFrame:
    """Drop-offs per POI cell, date and 12-hour clock ``hour`` (``hh``) or ``minute`` (``hh:mm``).

    Morning and evening share a row: ``11`` covers 11:xx and 23:xx.
    """
    if grain == "hour":
        name = "clock_hour"
    elif grain == "minute":
        name = "clock_minute"
    else:
        raise ValueError("grain must be 'hour' or 'minute'")
    # Formatting a timestamp would pass through the session's time zone; its parts don't.
    two_digits = lambda number: F.lpad(number.cast("string"), 2, "0")
    label = two_digits((F.hour("dropoff_datetime") + 11) % 12 + 1)
    if grain == "minute":
        label = F.concat(label, F.lit(":"), two_digits(F.minute("dropoff_datetime")))
    keys = {"dropoff_date": F.to_date("dropoff_datetime"), name: label}
    rows = cell_trip_counts(trips, pois_index, keys)
    return rows.select("grid_cell", "dropoff_date", name, "n", "pois")


def category_dropoffs(trips: DataFrame, pois: DataFrame, precision: int = 3) -> DataFrame:
    """Drop-offs per POI category, calendar date and hour of day.

    A located, timed drop-off counts once for every distinct category among the POI rows
    of its grid cell (a null category is a category of its own). Returns ``category,
    dropoff_date, hour, n_cells`` (cells of that category with a drop-off then) and
    ``n_trips``. Trips are counted per cell and hour before they meet the (cell, category)
    pairs, so the join sees one row per active cell-hour, never one per trip.
    """
    located = pois.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    categories = located.select(round_half_up(F.col("lat"), precision).alias("cell_lat"),
                                round_half_up(F.col("lon"), precision).alias("cell_lon"),
                                "category").distinct()
    cells = _timed_dropoff_cells(trips, precision)
    keys = [expr.alias(name) for name, expr in _day_hour_keys().items()]
    counts = cells.groupBy(*CELL_KEYS, *keys).agg(F.count(F.lit(1)).alias("n_trips"))
    joined = counts.join(categories, CELL_KEYS, "inner")
    return joined.groupBy("category", "dropoff_date", "hour").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n_trips").alias("n_trips"))


def hourly_baseline(cell_hours: DataFrame) -> DataFrame:
    """Mean cell-hour count across the active POI cells of each date and hour."""
    return cell_hours.groupBy("dropoff_date", "hour").agg(F.avg("n").alias("avg_n"))


def _surge_order() -> list[Column]:
    return [F.desc("ratio"), F.asc("grid_cell"), F.asc("dropoff_date"), F.asc("hour")]


def dropoff_surges(cell_hours: DataFrame, k: int = 20, baseline: str = "date_hour") -> DataFrame:
    """The ``k`` cell-hours with the highest count relative to a baseline mean.

    ``baseline='date_hour'``: mean over the active cells of the same date and hour.
    ``baseline='cell_day'``: mean over the same cell's active hours that day, returned as
    ``cell_day_avg``. Both means are window aggregates over the already aggregated
    cell-hours, so the trips are scanned once. A date-hour group holds at most one row per
    POI cell and a cell-day group at most 24 rows, whatever the number of trips.
    """
    if baseline == "date_hour":
        hour_group = Window.partitionBy("dropoff_date", "hour")
        rated = cell_hours.withColumn("ratio", F.col("n") / F.avg("n").over(hour_group))
        best = top_k(rated, k, _surge_order())
        return best.select("rank", "grid_cell", "hour", "dropoff_date", "ratio", "n", "pois")
    if baseline == "cell_day":
        day = Window.partitionBy("grid_cell", "dropoff_date")
        rated = cell_hours.withColumn("cell_day_avg", F.avg("n").over(day))
        rated = rated.withColumn("ratio", F.col("n") / F.col("cell_day_avg"))
        best = top_k(rated, k, _surge_order())
        return best.select("rank", "grid_cell", "hour", "dropoff_date", "ratio", "n",
                           "cell_day_avg", "pois")
    raise ValueError("baseline must be 'date_hour' or 'cell_day'")


def cell_hour_gaps(cell_hours: DataFrame) -> DataFrame:
    """Runs of hours without a drop-off inside each cell's active span.

    ``cell_hours`` holds ``grid_cell, dropoff_date, hour`` rows of active cell-hours (as
    :func:`cell_hour_dropoffs` returns them). Between a cell's first and last active hour,
    every maximal run of idle hours becomes ``grid_cell, gap_start, gap_end, n_hours``
    with ``gap_end`` the next active hour. A short run is a quiet spell; a long one
    points at missing data. Each active hour is compared with the cell's previous one,
    so no idle hour is generated and a cell's window holds at most one row per hour of
    the covered period, whatever the number of trips.
    """
    active = cell_hours.select("grid_cell", _hour_start().alias("active_hour")).distinct()
    previous = F.lag("active_hour").over(Window.partitionBy("grid_cell").orderBy("active_hour"))
    steps = active.select("grid_cell", "active_hour", previous.alias("previous_hour"))
    n_hours = F.timestamp_diff("HOUR", F.col("previous_hour"), F.col("active_hour")) - 1
    gaps = steps.select(
        "grid_cell",
        F.timestamp_add("HOUR", F.lit(1), F.col("previous_hour")).alias("gap_start"),
        F.col("active_hour").alias("gap_end"),
        n_hours.alias("n_hours"),
    )
    return gaps.filter(F.col("n_hours") > 0)


def surge_persistence(cell_hours: DataFrame, k: int = 20) -> DataFrame:
    """How long each of the ``k`` top date-hour surges lasts in its cell.

    For every surge of :func:`dropoff_surges` (date-hour baseline), ``n_following_hours``
    counts the clock hours right after it in which the same cell stays above its own
    date-hour mean without a break, and ``run_end`` is the start of the last hour of
    that run (the surge hour itself when the next hour is not above the mean; an idle
    hour never is). Returns the surge columns plus those two.

    Runs are found as islands of consecutive above-mean hours (hour index minus its row
    number within the cell), computed only for the ``k`` surge cells: the cell list is
    broadcast, its size bounded by ``k``. The ratio stage is shared by both uses, so the
    trips are aggregated once.
    """
    hour_group = Window.partitionBy("dropoff_date", "hour")
    rated = cell_hours.withColumn("ratio", F.col("n") / F.avg("n").over(hour_group))
    best = top_k(rated, k, _surge_order()).select("rank", "grid_cell", "hour", "dropoff_date",
                                                  "ratio", "n", "pois")
    hour_start = _hour_start()
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    above = (rated.filter(F.col("ratio") > 1)
             .join(F.broadcast(best.select("grid_cell").distinct()), "grid_cell", "left_semi")
             .select("grid_cell", "dropoff_date", "hour",
                     F.timestamp_diff("HOUR", epoch, hour_start).alias("hour_no")))
    in_cell = Window.partitionBy("grid_cell").orderBy("hour_no")
    islands = above.withColumn("island", F.col("hour_no") - F.row_number().over(in_cell))
    runs = islands.withColumn(
        "last_no", F.max("hour_no").over(Window.partitionBy("grid_cell", "island")))
    runs = runs.select("grid_cell", "dropoff_date", "hour",
                       (F.col("last_no") - F.col("hour_no")).alias("n_following_hours"),
                       F.timestamp_add("HOUR", F.col("last_no"), epoch).alias("run_end"))
    joined = best.join(runs, ["grid_cell", "dropoff_date", "hour"], "left")
    return joined.select(
        "rank", "grid_cell", "hour", "dropoff_date", "ratio", "n",
        F.coalesce(F.col("n_following_hours"), F.lit(0)).cast("long").alias("n_following_hours"),
        F.coalesce(F.col("run_end"), _hour_start()).alias("run_end"),
    )


def _hour_start() -> Column:
    """Start of the clock hour ``hour`` of ``dropoff_date``, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", F.col("hour"), F.col("dropoff_date").cast("timestamp_ntz"))


def busiest_cell_hours(cell_hours: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cell-hours with the largest raw counts."""
    order = [F.desc("n"), F.asc("grid_cell"), F.asc("dropoff_date"), F.asc("hour")]
    return top_k(cell_hours, k, order).select("rank", "grid_cell", "dropoff_date", "hour",
                                               "n", "pois")


SUNDAY = 1  # dayofweek(): 1 = Sunday ... 7 = Saturday


def at_clock_minute(ts: Column, hour: int, minute: int, clock: int = 12) -> Column:
    """The timestamp's minute is ``hour:minute`` on a 12-hour (both halves) or 24-hour clock."""
    if clock == 12:
        return ((F.hour(ts) % 12) == (hour % 12)) & (F.minute(ts) == minute)
    if clock == 24:
        return (F.hour(ts) == hour) & (F.minute(ts) == minute)
    raise ValueError("clock must be 12 or 24")


def hotspots(trips: DataFrame, pois_index: DataFrame, sunday: bool = True, at: str = "11:30",
             clock: int = 12, count: str = "pairs", k: int = 20) -> DataFrame:
    """Busiest POI-bearing drop-off cells at one clock minute, on Sundays or on other days.

    ``count='pairs'`` ranks by trip-POI row pairs (``n``); ``count='trips'`` ranks by true
    drop-offs (``n_trips``). Ties by grid cell.
    """
    hour, minute = (int(part) for part in at.split(":"))
    ts = F.col("dropoff_datetime")
    day = (F.dayofweek(ts) == SUNDAY) if sunday else (F.dayofweek(ts) != SUNDAY)
    chosen = trips.filter(day & at_clock_minute(ts, hour, minute, clock))
    per_cell = cell_trip_counts(chosen, pois_index, {})
    if count == "pairs":
        return top_k(per_cell, k, [F.desc("n"), F.asc("grid_cell")]).select(
            "rank", "grid_cell", "n", "pois")
    if count == "trips":
        return top_k(per_cell, k, [F.desc("n_trips"), F.asc("grid_cell")]).select(
            "rank", "grid_cell", "n_trips", "pois")
    raise ValueError("count must be 'pairs' or 'trips'")


def weekly_hotspots(trips: DataFrame, pois_index: DataFrame, at: str = "11:30", clock: int = 12,
                    k: int = 20) -> DataFrame:
    """Sunday and Monday-to-Saturday hotspots from one scan of the trips.

    Trips at the clock minute are counted per (day group, cell), joined to the POI index
    and ranked within each group; the per-group limit runs before the shuffle. Returns
    ``day_group`` (``Sunday`` or ``Weekday``), ``rank``, ``grid_cell``, ``n``, ``pois``.
    """
    hour, minute = (int(part) for part in at.split(":"))
    ts = F.col("dropoff_datetime")
    chosen = trips.filter(at_clock_minute(ts, hour, minute, clock))
    group = F.when(F.dayofweek(ts) == SUNDAY, F.lit("Sunday")).otherwise(F.lit("Weekday"))
    per_cell = cell_trip_counts(chosen, pois_index, {"day_group": group})
    ranked = top_k_per_group(per_cell, k, ["day_group"], [F.desc("n"), F.asc("grid_cell")])
    return ranked.select("day_group", F.col("rank").cast("int").alias("rank"), "grid_cell", "n",
                         "pois")


def poi_list_text(pois: Column) -> Column:
    """``[a, b]``: names unquoted and unchanged, joined by a comma and a space."""
    return F.concat(F.lit("["), F.array_join(pois, ", "), F.lit("]"))


def hotspot_line(df: DataFrame) -> Column:
    """``cell , n , [names]`` report line of a hotspot row."""
    return F.concat_ws(" , ", F.col("grid_cell"), F.col("n").cast("string"),
                       poi_list_text(F.col("pois")))


def hotspot_report_lines(weekly: DataFrame) -> DataFrame:
    """Report lines of the :func:`weekly_hotspots` rows: ``day_group, rank, line``."""
    return weekly.select("day_group", "rank", hotspot_line(weekly).alias("line"))


def cell_hour_report_lines(counts: DataFrame) -> DataFrame:
    """``cell , HH , dd-MM-yyyy , n , [names]`` lines of the :func:`cell_hour_dropoffs` rows,
    the newest date first, numbered by ``order_no``.

    Rows are numbered within their date; the rows of all newer dates, one sum per date, come
    before them. So no task sorts more than a day of cells.
    """
    newest = Window.orderBy(F.desc("_date")).rowsBetween(Window.unboundedPreceding, -1)
    dates = counts.groupBy(F.col("dropoff_date").alias("_date")).agg(F.count(F.lit(1)).alias("_rows"))
    dates = dates.select("_date", F.coalesce(F.sum("_rows").over(newest), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("dropoff_date").orderBy("grid_cell", "hour"))
    line = F.concat_ws(
        " , ", F.col("grid_cell"), F.lpad(F.col("hour").cast("string"), 2, "0"),
        F.date_format("dropoff_date", "dd-MM-yyyy"), F.col("n").cast("string"), poi_list_text(F.col("pois")))
    return counts.withColumn("_at", within).join(dates, F.col("dropoff_date") == F.col("_date")).select(
        (F.col("_before") + F.col("_at")).alias("order_no"), line.alias("line"))


def surge_report_lines(surges: DataFrame) -> DataFrame:
    """``cell , HH , dd-MM-yyyy , ratio , n , [names]`` report lines of the top surges."""
    line = F.concat_ws(
        " , ", F.col("grid_cell"), F.lpad(F.col("hour").cast("string"), 2, "0"),
        F.date_format("dropoff_date", "dd-MM-yyyy"), shortest_text(F.col("ratio")),
        F.col("n").cast("string"), poi_list_text(F.col("pois")))
    return surges.select("rank", line.alias("line"))
