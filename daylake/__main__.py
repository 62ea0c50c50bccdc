import sys

from daylake.cli import main

sys.exit(main())
