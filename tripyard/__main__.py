"""Entry point for ``python -m tripyard``."""

from tripyard.cli import main

if __name__ == "__main__":
    main()
