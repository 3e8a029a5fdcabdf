"""Entry point for ``python -m nightyield`` and ``spark-submit``."""

from nightyield.cli import main

if __name__ == "__main__":
    main()
