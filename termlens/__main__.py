import sys

from termlens.cli import main

sys.exit(main())
