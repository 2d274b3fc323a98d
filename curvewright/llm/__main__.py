"""Run a corpus job from the command line: ``python -m curvewright.llm JOB DATA``."""

from curvewright import cli
from curvewright.llm import queries

if __name__ == "__main__":
    cli.main(modules=[queries])
