"""Entry point for ``python -m cartlens.llm`` and ``spark-submit``."""

from cartlens.llm.cli import main

if __name__ == "__main__":
    main()
