"""Run a corpus job from the command line: ``python -m riskframe.llm JOB --input FOLDER``."""

from riskframe.cli import main
from riskframe.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
