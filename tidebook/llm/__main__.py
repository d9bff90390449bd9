"""Entry point for ``python -m tidebook.llm`` and for ``spark-submit``."""

import sys

from tidebook.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
