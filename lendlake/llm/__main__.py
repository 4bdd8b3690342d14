"""CLI entry point: `python -m lendlake.llm NAME --source FOLDER [--output FOLDER]`."""

import inspect

from lendlake.cli import main
from lendlake.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}

if __name__ == "__main__":
    main(queries=QUERIES)
