"""CLI for the corpus jobs: ``python -m cellarbook.llm JOB DATA_DIR [options]``."""

from cellarbook.cli import main
from cellarbook.llm.jobs import JOB_GROUPS

if __name__ == "__main__":
    main(subjects=JOB_GROUPS, program="cellarbook.llm")
