"""Entry point for ``python -m cyclefloor`` and for ``spark-submit``."""

from cyclefloor.cli import main

if __name__ == "__main__":
    main()
