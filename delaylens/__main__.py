"""CLI entry point for ``python -m delaylens`` and ``spark-submit``."""

from delaylens.cli import main

if __name__ == "__main__":
    main()
