import sys

from supplymart.cli import main

sys.exit(main())
