"""Point-of-sale analytics on Spark.

Reports, rankings, member totals, duplicate-safe sale ingestion, stock
ledgers and live views for a cafe and gaming shop, expressed as DataFrame
plans over Parquet tables.

Layout:
    sources    typed table loaders, command-log decoding, workbooks, snapshots
    functions  column expressions and small plan helpers (baskets, money, paging)
    operators  DataFrame-to-DataFrame operators grouped by business area
    plans      ready-to-run jobs that load a table folder and apply operators
    streaming  Structured Streaming versions of the live views
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
