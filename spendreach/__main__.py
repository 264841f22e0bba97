"""Entry point for ``python -m spendreach`` and for ``spark-submit``."""

from spendreach.cli import main

if __name__ == "__main__":
    main()
