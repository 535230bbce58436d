"""touchline: Spark jobs for minute-by-minute soccer match analytics.

The package turns match sheets (with XML event cells), player rating histories and a live
incident feed into typed incident tables, running event counts, point-in-time team strength and
per-match feature tables, and scores, evaluates and streams per-minute win/draw/loss forecasts.

Layout:
  sources/    declared-schema readers and writers (Parquet, CSV exports, the feed stream)
  functions/  column expressions (strict dates, the normal distribution function, XML leaves)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs taking (spark, data_dir) and returning a DataFrame
  streaming/  Structured Streaming jobs over the incident feed
"""

__version__ = "0.1.0"
