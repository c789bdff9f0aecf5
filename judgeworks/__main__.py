"""CLI entry point for ``python -m judgeworks`` and ``spark-submit``."""

from judgeworks.cli import main

if __name__ == "__main__":
    main()
