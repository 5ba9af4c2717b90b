"""Entry point for ``python -m routelake`` and ``spark-submit``."""

import sys

from routelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
