"""CLI entry point for ``python -m stopwise`` and spark-submit."""

from stopwise.cli import main

main()
