"""Apache Spark pipeline that loads zipped CSV flight data into a fact table and dashboard."""

__version__ = "0.1.0"
