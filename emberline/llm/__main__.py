"""Run a training-data report: ``python -m emberline.llm JOB DATA_DIR [--output FOLDER] [--set NAME=VALUE ...]``."""

from emberline.cli import get_module_jobs, main
from emberline.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
