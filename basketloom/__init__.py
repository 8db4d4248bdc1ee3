"""Market-basket mining and text similarity as Spark DataFrame jobs."""

__version__ = "0.1.0"
