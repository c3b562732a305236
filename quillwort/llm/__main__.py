"""``python -m quillwort.llm``: list or run the corpus jobs."""

import inspect

from quillwort.cli import main
from quillwort.llm import jobs

if __name__ == "__main__":
    functions = inspect.getmembers(jobs, inspect.isfunction)
    main(
        known={name: job for name, job in functions if job.__module__ == jobs.__name__}
    )
