import sys

from keyedflow.cli import main

sys.exit(main())
