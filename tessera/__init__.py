"""tessera: an equity-fundamentals warehouse written as Spark DataFrame jobs.

The package turns raw provider feeds (long-form price ticks, a market-cap feed,
wide quarterly statements, vendor quotes, purchase lots and an access log) into
clean warehouse tables, loads them incrementally with data-quality gates, and
derives quarterly and trailing figures, accounting ratios and daily valuation
multiples.

Layout:

- ``sources``: explicit-schema readers for the landed feeds and the parquet
  warehouse (create, append, overwrite, partition-wise upsert).
- ``functions``: column expressions (text, dates, safe arithmetic, statistics).
- ``operators``: reusable ``DataFrame -> DataFrame`` building blocks
  (cleaning, reshaping, joins, time series, incremental loads, quality checks,
  summaries, statistical tests, user-function escape hatches).
- ``plans``: the jobs themselves, one function per query, each taking a
  session and a folder of landed tables.
- ``streaming``: the file-stream version of the price load.
"""

__version__ = "0.1.0"
