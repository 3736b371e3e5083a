"""CLI entry point for ``python -m pagepulse`` and ``spark-submit``."""

from pagepulse.cli import main

if __name__ == "__main__":
    main()
