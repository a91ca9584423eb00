"""Shop-floor production analytics on Spark.

The package turns raw shop-floor work-log items (clock-in / clock-out records)
and ERP production-order tables into a clean work log, an order dimension and
a set of production marts: cycle time per product, output per day and week,
today's orders with expected minutes, in-progress forecasts and
actual-versus-planned performance, plus a calendar dimension and data-quality
checks.

Layout:

* ``functions``  Column-level building blocks (parsing, barcode cleaning,
  rounding).
* ``sources``    Readers with explicit schemas, change-feed page flattening,
  JDBC reads and table sinks.
* ``operators``  DataFrame -> DataFrame transformations (cleaning, ERP
  extract, staging, marts, reports, calendar, quality checks, estimates).
* ``plans``      Jobs that wire operators to input folders and stored tables.
* ``streaming``  Structured Streaming ingestion of the change feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
