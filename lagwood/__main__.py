"""Entry point for ``python -m lagwood`` and ``spark-submit``."""

from lagwood.cli import main

if __name__ == "__main__":
    main()
