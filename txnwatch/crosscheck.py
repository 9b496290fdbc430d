"""Reference SQL for cross-checking query and job results on another engine.

The statements use DuckDB's dialect, read the source tables by name and live in a `sql` folder next
to the code they verify. They deliberately favor simplicity over scalability.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("txnwatch.plans", "txnwatch.jobs", "txnwatch.streaming")


def load_statements() -> dict[str, str]:
    """Load all statements by name, recursively replacing `{name}` with the statement it names."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: render(match.group(1)), templates[name]
        )

    return {name: render(name) for name in sorted(templates)}
