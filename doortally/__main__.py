import sys

from doortally.cli import main

sys.exit(main())
