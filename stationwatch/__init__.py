"""Weather-station analytics on Spark: ingest readings, monitor them in real time and aggregate them."""

__version__ = "0.1.0"
