"""Entry point for ``python -m climalert`` and ``spark-submit``."""

import sys

from climalert.cli import main

if __name__ == "__main__":
    sys.exit(main())
