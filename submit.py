"""Entry point for spark-submit, for example: spark-submit submit.py export spec.json out/"""

import sys

from rowmint.cli import main

if __name__ == "__main__":
    sys.exit(main())
