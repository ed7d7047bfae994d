"""PySpark pipeline that loads product events from a paginated API into bronze, silver and gold tables."""

__version__ = "0.1.0"
