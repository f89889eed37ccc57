"""Structured Streaming jobs over the post feed, the relay lines and the trip lines.

Every stream keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off. Sinks are either Spark's file sink (exactly-once through its metadata log)
or a :class:`~meterline.streaming.batches.BatchTable`, which counts a repeated batch once.
"""
