"""Entry point for ``python -m tidebook`` and for ``spark-submit``."""

import sys

from tidebook.cli import main

sys.exit(main())
