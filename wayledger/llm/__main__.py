"""The corpus jobs on the command line: `python -m wayledger.llm JOB CORPUS_FOLDER`."""

import sys

from wayledger.cli import main
from wayledger.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
