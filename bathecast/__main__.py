import sys

from bathecast.cli import main

sys.exit(main())
