"""Entry point for ``python -m scorelake`` and ``spark-submit``."""

import sys

from scorelake.cli import main

sys.exit(main())
