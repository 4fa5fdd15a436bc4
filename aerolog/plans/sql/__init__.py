"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the same rows as the job of that name over
views named after the tables (``requests``, ``readings``, ``nodes``, ...).
The test suite runs both and compares them.  A line ``-- include <file>`` stands
for the steps in that file, which several jobs begin with.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    folder = resources.files(__name__)
    text = folder.joinpath(f"{name}.sql").read_text()
    return re.sub(r"(?m)^-- include (\S+)$", lambda line: folder.joinpath(line[1]).read_text(), text)
