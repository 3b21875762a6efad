"""The entry point for `python -m commitlake` and for spark-submit."""

import sys

from commitlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
