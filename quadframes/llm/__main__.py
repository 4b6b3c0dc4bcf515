"""``python -m quadframes.llm JOB ...`` runs one corpus job."""

from quadframes.cli import get_module_jobs, main
from quadframes.llm import jobs

if __name__ == "__main__":
    main(known=get_module_jobs(jobs))
