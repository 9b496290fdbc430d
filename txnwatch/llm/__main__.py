"""CLI for the corpus queries: `python -m txnwatch.llm <query> --source <folder> [options]`."""

from txnwatch.cli import discover_commands, main
from txnwatch.llm import queries

main(available=discover_commands([queries]))
