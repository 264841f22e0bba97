"""Entry point for ``python -m spendreach.llm`` and for ``spark-submit``."""

from spendreach.cli import main
from spendreach.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
