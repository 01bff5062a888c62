"""Entry point for ``python -m taxaspark`` and ``spark-submit``."""

from taxaspark.cli import main

if __name__ == "__main__":
    main()
