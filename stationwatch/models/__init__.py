"""Models trained on the readings: network-wide models use MLlib, per-station models use aggregations."""
