"""CLI entry point for `python -m erapanel` and `spark-submit`."""

from erapanel.cli import main

if __name__ == "__main__":
    main()
