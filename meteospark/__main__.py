"""CLI entry point for ``python -m meteospark`` and ``spark-submit``."""

from meteospark.cli import main

main()
