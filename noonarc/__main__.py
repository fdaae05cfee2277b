"""CLI entry point for ``python -m noonarc`` and ``spark-submit``."""

from noonarc.cli import main

if __name__ == "__main__":
    main()
