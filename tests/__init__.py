"""Tests for the library. Sample datasets are read from the directory set in TEST_DATA_DIR."""
