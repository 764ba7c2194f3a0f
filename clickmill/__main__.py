import sys

from clickmill.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
