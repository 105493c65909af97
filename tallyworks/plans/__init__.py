"""The jobs, one subpackage per subject.

A job takes a session and `data_dir`, the folder of its Parquet tables, and returns its main result.
Jobs that also produce tables and reports write them below `output`, or to a new folder on shared
storage if none is given.
"""

from collections.abc import Callable
from typing import TypeVar

Function = TypeVar("Function", bound=Callable)

COMMANDS: dict[str, Callable] = {}


def command(function: Function) -> Function:
    """Offer a function on the command line, under its own name."""
    COMMANDS[function.__name__] = function
    return function
