"""Run a corpus query from the command line: ``python -m studyfacts.llm QUERY DATA_DIR [options]``."""

from studyfacts.__main__ import main
from studyfacts.jobs import discover_jobs
from studyfacts.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
