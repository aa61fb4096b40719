"""Command-line entry point for the corpus jobs: `python -m adtally.llm`."""

from adtally.cli import discover_jobs, main
from adtally.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(jobs=discover_jobs(jobs)))
