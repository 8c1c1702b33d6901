from tickloom.catalog import discover_jobs
from tickloom.cli import main
from tickloom.llm import jobs

raise SystemExit(main(jobs=discover_jobs(jobs)))
