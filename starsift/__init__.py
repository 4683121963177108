"""Analytics and data mining for business reviews, written as Spark jobs."""

__version__ = "0.1.0"
