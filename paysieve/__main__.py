"""CLI entry point for ``python -m paysieve`` and ``spark-submit``."""

import sys

from paysieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
