"""CLI entry point for ``python -m apptrail`` and ``spark-submit``."""

from apptrail.cli import main

if __name__ == "__main__":
    main()
