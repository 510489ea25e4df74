"""Entry point for ``python -m wellstead`` and ``spark-submit``."""

from wellstead.cli import main

if __name__ == "__main__":
    main()
