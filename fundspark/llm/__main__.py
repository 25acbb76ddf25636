"""The command line of the corpus jobs: `python -m fundspark.llm JOB DATA_DIR [options]`."""

from fundspark.cli import main
from fundspark.jobs import discover_jobs
from fundspark.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
