"""Entry point for ``python -m kickcast``."""

from kickcast.cli import main

if __name__ == "__main__":
    main()
