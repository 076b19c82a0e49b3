"""Entry point for ``python -m siftwell`` and ``spark-submit``."""

from siftwell.cli import main

if __name__ == "__main__":
    main()
