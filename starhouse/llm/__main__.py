"""The corpus jobs on the command line: ``python -m starhouse.llm <job> --corpus-dir ... [options]``."""

from starhouse.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
