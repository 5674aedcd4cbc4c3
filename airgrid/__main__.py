"""Entry point for ``python -m airgrid`` and ``spark-submit``."""

from airgrid.cli import main

if __name__ == "__main__":
    main()
