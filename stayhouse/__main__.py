"""Entry point for `python -m stayhouse` and for spark-submit."""

import sys

from stayhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
