"""Entry point for ``python -m starhouse``. Can also be run with spark-submit."""

import sys

from starhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
