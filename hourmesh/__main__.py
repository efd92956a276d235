"""Entry point for `python -m hourmesh` and spark-submit."""

import sys

from hourmesh.cli import main

if __name__ == "__main__":
    sys.exit(main())
