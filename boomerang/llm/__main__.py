"""CLI entry point for corpus jobs: `python -m boomerang.llm JOB --data FOLDER`."""

import sys

from boomerang.cli import get_module_jobs, main
from boomerang.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
