"""Run a corpus job from the command line."""

from tickfold.cli import main
from tickfold.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
