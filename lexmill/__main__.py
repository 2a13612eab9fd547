"""The entry point for ``python -m lexmill`` and for ``spark-submit``."""

from lexmill.cli import main

if __name__ == "__main__":
    main()
