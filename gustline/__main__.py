"""``python -m gustline``: the feeder, analyzer and aggregator commands."""

import sys

from gustline.cli import main

sys.exit(main())
