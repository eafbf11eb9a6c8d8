"""Entry point for ``python -m nextclose`` and ``spark-submit``."""

from nextclose.cli import main

if __name__ == "__main__":
    main()
