"""Run a corpus job from the command line: `python -m colophon.llm JOB --input FOLDER`."""

from colophon.cli import main
from colophon.jobs import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(["colophon.llm"]))
