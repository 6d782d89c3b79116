"""Entry point for ``python -m applytics`` and ``spark-submit``."""

from applytics.cli import main

main()
