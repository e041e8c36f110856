"""voltcast: energy-consumption forecasting for metered series with little history, on Spark.

The package is organised as:

* ``sources``   - declared schemas, table readers and the delimited-text sink.
* ``functions`` - column expressions: calendar parts, day-off flags, strict aggregates, binning.
* ``operators`` - DataFrame -> DataFrame building blocks: ingest, enrichment, profiles,
  forecasts, diagnostics, data-quality reports and backtests.
* ``models``    - boosted-tree feature tables, training, early stopping and tuning (MLlib).
* ``streaming`` - Structured Streaming ingest that keeps cleaned tables current.
* ``plans``     - runnable jobs: each takes a folder of input tables and returns a DataFrame.
"""

__version__ = "0.1.0"
