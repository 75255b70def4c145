"""The entry point for ``python -m loamwatch`` and for ``spark-submit``."""

from loamwatch.cli import main

if __name__ == "__main__":
    main()
