"""CLI entry point for `python -m troylake` and `spark-submit`."""

import sys

from troylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
