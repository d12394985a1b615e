"""The entry point for ``python -m runrate`` and ``spark-submit``."""

import sys

from runrate.cli import main

if __name__ == "__main__":
    sys.exit(main())
