"""Entry point for ``python -m gevel.llm``."""

from gevel.llm.cli import main

if __name__ == "__main__":
    main()
