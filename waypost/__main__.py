"""CLI entry point. Run with ``python -m waypost`` or pass this file to spark-submit."""

import sys

from waypost.cli import main

sys.exit(main())
