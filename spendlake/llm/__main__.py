"""Run an operator from the command line."""

from spendlake.llm.cli import main

if __name__ == "__main__":
    main()
