"""CLI entry point for ``python -m payops`` and ``spark-submit``."""

from payops.cli import main

if __name__ == "__main__":
    main()
