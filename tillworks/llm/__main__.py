"""Entry point for ``python -m tillworks.llm``."""

import sys

from tillworks.llm.cli import main

sys.exit(main())
