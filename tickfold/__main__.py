"""CLI entry point for ``python -m tickfold`` and ``spark-submit``."""

from tickfold.cli import main

if __name__ == "__main__":
    main()
