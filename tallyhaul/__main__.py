"""CLI entry point for `python -m tallyhaul` and spark-submit."""

import sys

from tallyhaul.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
