"""Entry point for running the package with ``python -m rosterdock`` or ``spark-submit``."""

from rosterdock.cli import main

main()
