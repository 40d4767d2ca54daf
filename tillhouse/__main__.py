"""CLI entry point. Run with `python -m tillhouse` or pass this file to `spark-submit`."""

from tillhouse.cli import main

main()
