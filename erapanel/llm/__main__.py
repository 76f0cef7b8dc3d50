"""CLI entry point for the text operators: `python -m erapanel.llm <job> <data folder>`."""

from erapanel.cli import main
from erapanel.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
