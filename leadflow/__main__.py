"""Entry point for ``python -m leadflow`` and ``spark-submit``."""

import sys

from leadflow.cli import main

sys.exit(main())
