"""CLI entry point for `python -m fuelmart` and `spark-submit`."""

import sys

from fuelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
