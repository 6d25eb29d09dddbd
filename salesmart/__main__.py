"""Entry point for ``python -m salesmart`` and ``spark-submit``."""

import sys

from salesmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
