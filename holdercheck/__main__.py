"""Entry point for ``python -m holdercheck`` and the application file for ``spark-submit``."""

from holdercheck.cli import main

main()
