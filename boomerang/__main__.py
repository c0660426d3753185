"""Run a job from the command line: `python -m boomerang --help`."""

import sys

from boomerang.cli import main

sys.exit(main())
