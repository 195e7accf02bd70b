"""Entry point for `python -m swipesift` and spark-submit."""

import sys

from swipesift.cli import main

if __name__ == "__main__":
    sys.exit(main())
