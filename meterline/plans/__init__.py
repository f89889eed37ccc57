"""Query entry points and whole jobs.

``plans.queries_*`` modules expose one function per query, each taking a session and a
folder of Parquet tables and returning a DataFrame. ``plans.jobs`` holds the whole jobs
that read input paths and write their results to output paths; ``plans.cli`` runs them.
"""
