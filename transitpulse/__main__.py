import sys

from transitpulse.cli import main

sys.exit(main())
