"""CLI entry point for ``python -m dockmart`` and ``spark-submit``."""

from dockmart.cli import main

main()
