import sys

from rxtally.cli import main

sys.exit(main())
