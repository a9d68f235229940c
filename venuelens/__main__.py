import sys

from venuelens.cli import main

sys.exit(main())
