"""Entry point for ``python -m veragauge`` and ``spark-submit``."""

from veragauge.cli import main

main()
