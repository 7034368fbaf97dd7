"""Entry point for ``python -m tillworks``."""

import sys

from tillworks.cli import main

sys.exit(main())
