"""Corpus CLI entry point for ``python -m monthloom.llm`` and ``spark-submit``."""

from monthloom.llm.cli import main

if __name__ == "__main__":
    main()
