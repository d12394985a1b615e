"""Entry point for ``python -m runrate.llm``."""

from runrate.llm.cli import main

if __name__ == "__main__":
    main()
