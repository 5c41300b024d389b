"""Entry point for ``python -m gevel`` and ``spark-submit``."""

from gevel.cli import main

if __name__ == "__main__":
    main()
