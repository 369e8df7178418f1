"""Entry point for ``python -m latecast`` and for ``spark-submit``."""

from latecast.cli import main

if __name__ == "__main__":
    main()
