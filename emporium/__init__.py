"""emporium: a retail analytics warehouse on stock Apache Spark.

Raw JSON-lines deliveries of customers, orders and line items are ingested into
append-only bronze tables (declared types, rescued fields, schema evolution),
cleaned into silver, folded into current-state (SCD type 1) and full-history
(SCD type 2) gold tables, and summarised into daily sales, membership metrics,
executive reports, data-quality checks and a revenue forecast.

Layout:

- ``emporium.sources``   landing feeds, JSON-line parsing, table and folder I/O
- ``emporium.functions`` column expressions: exact rounding, calendar parts, seeded draws
- ``emporium.operators`` DataFrame-to-DataFrame transforms for every layer
- ``emporium.plans``     the batch warehouse graph and one job per named dataset
- ``emporium.streaming`` run-by-run ingest, batch-by-batch SCD maintenance, refresh
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
