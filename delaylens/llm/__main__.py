"""Entry point for running the corpus CLI with ``python -m delaylens.llm`` or ``spark-submit``."""

from delaylens.llm.cli import main

if __name__ == "__main__":
    main()
