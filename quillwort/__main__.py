"""Entry point for ``python -m quillwort`` and ``spark-submit``."""

from quillwort.cli import main

if __name__ == "__main__":
    main()
