"""Entry point for ``python -m rillwatch`` and ``spark-submit``."""

from rillwatch.cli import main

main()
