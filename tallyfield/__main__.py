"""CLI entry point for ``python -m tallyfield`` and ``spark-submit``."""

from tallyfield.cli import main

if __name__ == "__main__":
    main()
