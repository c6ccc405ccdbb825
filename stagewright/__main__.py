import sys

from stagewright.cli import main

sys.exit(main())
