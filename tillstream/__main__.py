"""Entry point for ``python -m tillstream`` and ``spark-submit tillstream/__main__.py``."""

from tillstream.cli import main

main()
