"""Entry point for ``python -m lintel`` and ``spark-submit``."""

from lintel.cli import main

if __name__ == "__main__":
    main()
