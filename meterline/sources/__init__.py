"""Declared schemas, readers and writers. I/O stays here; operators write nothing but intermediate tables."""

from meterline.sources.tables import (
    CORPUS_LINES_SCHEMA,
    POI_SCHEMA,
    POST_FEED_SCHEMA,
    RELAY_LINES_SCHEMA,
    TAXI_TRIPS_SCHEMA,
    TRIP_LINES_SCHEMA,
    read_corpus_lines,
    read_poi_places,
    read_post_feed,
    read_relay_lines,
    read_taxi_trips,
    read_trip_lines,
    register_views,
    table_path,
)

__all__ = [
    "CORPUS_LINES_SCHEMA",
    "POI_SCHEMA",
    "POST_FEED_SCHEMA",
    "RELAY_LINES_SCHEMA",
    "TAXI_TRIPS_SCHEMA",
    "TRIP_LINES_SCHEMA",
    "read_corpus_lines",
    "read_poi_places",
    "read_post_feed",
    "read_relay_lines",
    "read_taxi_trips",
    "read_trip_lines",
    "register_views",
    "table_path",
]
