"""CLI entry point for `python -m candleworks` and `spark-submit`."""

from candleworks.cli import main

if __name__ == "__main__":
    main()
