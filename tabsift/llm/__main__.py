"""Run a training-data job: ``python -m tabsift.llm JOB --data-dir DIR [--result DIR] ...``."""

from tabsift.__main__ import main
from tabsift.catalog import discover_jobs
from tabsift.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
