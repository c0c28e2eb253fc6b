"""Entry point for ``python -m hearthstat`` and ``spark-submit``."""

from hearthstat.cli import main

main()
