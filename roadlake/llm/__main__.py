"""Entry point for running the corpus CLI with `python -m roadlake.llm` or `spark-submit`."""

from roadlake.llm.cli import main

if __name__ == "__main__":
    main()
