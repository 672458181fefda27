"""Run a corpus job from the command line: python -m broadsheet.llm JOB FOLDER."""

from broadsheet import cli
from broadsheet.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs), program="broadsheet.llm")
