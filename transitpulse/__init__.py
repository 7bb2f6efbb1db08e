"""Analytics for real-time public-transport feeds on Apache Spark."""

__version__ = "0.1.0"
