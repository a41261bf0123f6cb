"""Structured Streaming jobs that incrementally update a dataset's tables.

Each job starts a query and returns it. By default the query processes all available data and stops;
with ``interval``, such as ``"1 minute"``, it keeps running. No job uses a watermark, because trips
and requests must be counted however late they arrive.
"""
