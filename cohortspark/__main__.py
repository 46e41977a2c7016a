"""Entry point for ``python -m cohortspark`` and ``spark-submit``."""

from cohortspark.cli import main

main()
