"""Command-line entry point for the corpus jobs: ``python -m tallyworks.llm COMMAND --option value ...``."""

from importlib import import_module

from tallyworks.cli import main

import_module("tallyworks.llm.queries")
main()
