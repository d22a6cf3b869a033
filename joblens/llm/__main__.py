"""Run a corpus job from the command line: ``python -m joblens.llm JOB --input DIR [--output DIR]``."""

import sys

from joblens.cli import main
from joblens.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
