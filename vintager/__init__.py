"""vintager: turn published statistical releases into analysis-ready tables on Spark.

Workbook rows, a download ledger and watched-page snapshots go in; long-format fact
tables, merged revisions, release calendars, page-change reports and conformed
warehouse observations come out. Every job is a DataFrame plan.

Layout:
  functions/  column expressions (cell coercion, periods, URLs, dates)
  sources/    table readers, workbook and HTML decoders
  operators/  DataFrame -> DataFrame building blocks (classify, reshape, merge, ...)
  plans/      jobs that read a store directory and compose operators
  sinks/      CSV / JSON / wide-table writers
  streaming/  Structured Streaming versions of the ingest and page-monitor jobs
"""

__version__ = "0.1.0"
