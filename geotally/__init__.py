"""geotally: location check-in analytics on Spark.

Reads check-ins from message topics, CSV exports or typed tables, parses and
cleans them, and computes windowed statistics per location and per user:
visit counts, time spent, distinct visitors and leaderboards.  The same
DataFrame operators serve batch jobs and Structured Streaming jobs.

Layout
------
functions/  column expressions (parsing numbers and times, encoding lines)
operators/  DataFrame -> DataFrame transforms (parse, window, aggregate, rank)
sources/    readers for topics, CSV exports and typed tables
sinks/      writers for topics, keyed tables, time-series points, the console
streaming/  Structured Streaming queries and the long-running jobs
plans/      named end-to-end queries taking (spark, tables_dir)
views.py    temporary views of the parsed inputs for SQL users
cli.py      ``python -m geotally list | run <job>``
"""

__version__ = "0.1.0"
