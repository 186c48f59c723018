"""Entry point for ``python -m blockweir`` and ``spark-submit``."""

import sys

from blockweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
