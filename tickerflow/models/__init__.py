"""Transformations that first fit parameters to the data, using Spark aggregations or MLlib."""
