"""CLI entry point for `python -m examloom` and spark-submit."""

from examloom.cli import main

if __name__ == "__main__":
    main()
