"""Entry point for ``python -m loanlab`` and ``spark-submit``."""

import sys

from loanlab.cli import main

if __name__ == "__main__":
    sys.exit(main())
