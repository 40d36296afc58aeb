"""Entry point for running the CLI with `python -m tidebook` or `spark-submit`."""

import sys

from tidebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
