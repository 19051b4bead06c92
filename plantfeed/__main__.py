"""Entry point for ``python -m plantfeed``."""

from plantfeed.cli import main

if __name__ == "__main__":
    main()
