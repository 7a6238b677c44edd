"""Entry point for ``python -m brinelab`` and for ``spark-submit``."""

import sys

from brinelab.cli import main

if __name__ == "__main__":
    sys.exit(main())
