"""CLI entry point. Run ``python -m tabrisk``, or pass this file to ``spark-submit``."""

from tabrisk.cli import main

if __name__ == "__main__":
    main()
