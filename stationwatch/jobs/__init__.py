"""Batch ETL jobs: the feeder, the aggregator and table maintenance."""
