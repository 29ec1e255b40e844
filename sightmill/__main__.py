"""Entry point for ``python -m sightmill``."""

from sightmill.cli import main

if __name__ == "__main__":
    main()
