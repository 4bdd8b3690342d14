"""Entry point for `python -m lendlake` and for `spark-submit`."""

from lendlake.cli import main

if __name__ == "__main__":
    main()
