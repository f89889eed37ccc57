"""meterline: Spark-native analytics for taxi trips, wiki text and social-post streams.

The library is a set of DataFrame -> DataFrame transformations built from Spark's
built-in expressions, plus whole jobs that read inputs from paths and write their
results. Sub-packages:

- ``sources``   declared schemas, readers and writers
- ``functions`` column expressions shared by the operators (strict parsing, rounding, tokens)
- ``operators`` the analytics: fleet, geo grid, text, posts and follower reach
- ``plans``     query entry points over a folder of tables, and whole jobs over paths
- ``streaming`` Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
