"""A medallion sales warehouse on Spark: raw bronze, cleaned silver and a gold star schema."""

__version__ = "0.1.0"
