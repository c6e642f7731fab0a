"""Entry point for ``python -m carrel`` and ``spark-submit``."""

from carrel.cli import main

if __name__ == "__main__":
    main()
