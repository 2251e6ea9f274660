"""Run a corpus report from the command line."""

from lagwood.cli import main
from lagwood.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
