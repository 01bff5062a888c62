"""Entry point for ``python -m taxaspark.llm`` and ``spark-submit``."""

from taxaspark.llm.commands import main

if __name__ == "__main__":
    main()
