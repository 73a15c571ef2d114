"""Entry point for ``python -m termsieve`` and ``spark-submit``."""

import sys

from termsieve.cli import main

sys.exit(main())
