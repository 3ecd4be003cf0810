import sys

from tickpulse.cli import main

sys.exit(main())
