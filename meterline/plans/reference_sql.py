"""DuckDB statements that state what each exactly-defined query returns.

Each ``<query>.sql`` file beside this module is written in the plain, naive form (joins
that fan out trips to every POI row, window sums expanded record by record, brute-force
leaderboards per slide), so it checks the Spark plans' rewrites independently. The
statements read the input tables as views named ``taxi_trips``, ``trip_lines``,
``poi_places``, ``post_feed``, ``relay_lines`` and ``corpus_lines``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}
