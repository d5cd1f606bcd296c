"""CLI entry point for ``python -m stationwatch`` and spark-submit."""

from stationwatch.cli import main

if __name__ == "__main__":
    main()
