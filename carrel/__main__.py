"""Entry point for `python -m carrel` and for `spark-submit`."""

from carrel.cli import main

if __name__ == "__main__":
    main()
