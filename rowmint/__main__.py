"""Entry point for `python -m rowmint`."""

import sys

from rowmint.cli import main

if __name__ == "__main__":
    sys.exit(main())
