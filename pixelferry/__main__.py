"""Entry point for ``python -m pixelferry``."""

from pixelferry.cli import main

if __name__ == "__main__":
    main()
