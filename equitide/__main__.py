"""CLI entry point for ``python -m equitide`` and ``spark-submit equitide/__main__.py``."""

from equitide.cli import main

if __name__ == "__main__":
    main()
