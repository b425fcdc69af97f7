"""Entry point for ``python -m grainhouse`` and ``spark-submit``."""

from grainhouse.cli import main

main()
