"""Command-line entry point for the corpus jobs."""

import sys

from shelfcast.cli import main
from shelfcast.llm.queries import JOBS

sys.exit(main(jobs={job.__name__: job for job in JOBS}))
