"""CLI entry point for ``python -m factvintage`` and ``spark-submit``."""

import sys

from factvintage.cli import main

if __name__ == "__main__":
    sys.exit(main())
