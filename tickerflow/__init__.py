"""Stock price and trading activity analytics on Apache Spark.

Clients check, buy and sell stocks through a web service. This library turns their requests into priced
events, ingests those events from topics into Parquet tables, summarises price histories, and builds
reports from the results. Each subpackage depends only on the ones listed before it:

- ``functions``: column expressions.
- ``sources``: reading and writing tables, topics and the catalog.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``models``: transformations that fit parameters to the data first.
- ``streaming``: long-running Structured Streaming queries.
- ``jobs``: batch jobs that maintain stored tables.
- ``plans``: named queries, each a function that takes a SparkSession and a directory of input tables.
"""
