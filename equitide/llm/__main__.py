"""Entry point for running the text operators with ``python -m equitide.llm`` or ``spark-submit``."""

from equitide.llm.cli import main

if __name__ == "__main__":
    main()
