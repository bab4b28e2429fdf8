"""Entry point for ``python -m tillguard`` and ``spark-submit``."""

from tillguard.cli import main

if __name__ == "__main__":
    main()
