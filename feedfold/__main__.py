"""CLI entry point for ``python -m feedfold`` and ``spark-submit feedfold/__main__.py``."""

import sys

from feedfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
