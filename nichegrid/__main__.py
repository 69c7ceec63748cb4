import sys

from nichegrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
