"""CLI entry point. Run with `python -m devigil`, or pass this file to spark-submit."""

import sys

from devigil.cli import main

sys.exit(main())
