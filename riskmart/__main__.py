import sys

from riskmart.cli import main

sys.exit(main())
