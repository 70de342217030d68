"""tickframe: exchange market-data pipelines on Apache Spark.

Raw feed messages are landed into bronze tables, raw trades are typed,
validated and deduplicated into a clean trade table, and open/high/low/close/
volume candles are built at five resolutions.  Every step is a DataFrame
transformation, so the same code serves full builds, incremental refreshes
and Structured Streaming.

Subpackages:

* ``functions``  column expressions (JSON decoding, epoch times, buckets, text numbers)
* ``operators``  DataFrame -> DataFrame steps (feeds, trades, candles, checks, ...)
* ``sources``    table readers and writers (raw tables, partitioned upserts, JSON Lines)
* ``plans``      whole jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming versions of landing, cleaning and candles
"""

__version__ = "0.1.0"
