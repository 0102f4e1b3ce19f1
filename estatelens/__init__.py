"""estatelens: property-sale analytics on Spark.

The package turns loosely formatted house-sale feeds into typed tables, market
reports, data-quality profiles and a linear price model.  Every step is a
Spark DataFrame transformation, so the same code runs on a laptop session and
on a cluster.

Layout
------
functions   column expressions: numeral rules, date parsing, missing tokens
sources     readers for the raw feeds (Parquet tables or CSV files) and checks
operators   DataFrame -> DataFrame building blocks (typing, reports, profiles,
            history, quantiles, features, regression)
sinks       CSV report files, publishing, metric text files
plans       whole jobs: the report refresh, the model job, the sales merge
streaming   Structured Streaming versions of ingestion and reports
catalog     every named query as a function of (spark, data_dir)
"""

__version__ = "0.1.0"
