"""Prepare a text corpus for training. Each job is a command; ``JOB --help`` describes it."""

from noonarc.cli import main
from noonarc.llm import jobs
from noonarc.plans.catalog import get_jobs

if __name__ == "__main__":
    main(jobs=get_jobs(jobs), description=__doc__)
