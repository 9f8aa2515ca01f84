"""Entry point for ``python -m cartlens`` and ``spark-submit``."""

from cartlens.cli import main

if __name__ == "__main__":
    main()
