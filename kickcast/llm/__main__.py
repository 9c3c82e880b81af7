"""Entry point for ``python -m kickcast.llm``."""

from kickcast.llm.cli import main

if __name__ == "__main__":
    main()
