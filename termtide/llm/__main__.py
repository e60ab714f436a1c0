from termtide.cli import discover_jobs, main
from termtide.llm import queries

main(jobs=discover_jobs(queries))
