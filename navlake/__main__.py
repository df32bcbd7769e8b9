"""Entry point for `python -m navlake` and `spark-submit`."""

from navlake.cli import main

if __name__ == "__main__":
    main()
