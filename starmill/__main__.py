"""Entry point for ``python -m starmill`` and for ``spark-submit``."""

import sys

from starmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
