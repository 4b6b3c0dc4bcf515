"""CLI entry point for ``python -m quadframes``."""

from quadframes.cli import main

if __name__ == "__main__":
    main()
