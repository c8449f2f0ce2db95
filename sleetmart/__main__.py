"""Entry point for ``python -m sleetmart`` and ``spark-submit``."""

import sys

from sleetmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
