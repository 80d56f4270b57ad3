"""shopcast: retail sales analytics and demand forecasting on Apache Spark.

The package turns a daily shop/item sales log plus its shop, item and
category dimensions into cleaned and enriched daily tables, a monthly
shop-item panel with lag, price and category features, prepared training
data, tree-ensemble and per-series forecasts, and the reports a results
dashboard shows.  Every job is a DataFrame plan (or an MLlib estimator) so
that Catalyst and AQE choose the physical strategy.

Layout:

* ``sources``   -- declared schemas, table readers and CSV/parquet sinks.
* ``functions`` -- column expressions (strict day-first dates, guarded ratios).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- jobs over a folder of input tables, one per report.
* ``streaming`` -- incremental cleaning, roll-up and merge of arriving sales.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
