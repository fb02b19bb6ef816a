import sys

from lifecycle_analytics.cli import main

sys.exit(main())
