"""Entry point for `python -m holdfast` and for `spark-submit`."""

import sys

from holdfast.cli import main

sys.exit(main())
