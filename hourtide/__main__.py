"""Entry point for ``python -m hourtide`` and ``spark-submit``."""

from hourtide.cli import main

if __name__ == "__main__":
    main()
