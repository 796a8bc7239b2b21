"""The SQL statements beside the jobs, which state what the jobs return."""

from __future__ import annotations

import os
import re

FOLDER = os.path.dirname(__file__)


def statement_names() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(f[:-4] for f in os.listdir(FOLDER) if f.endswith(".sql"))


def statement(name: str) -> str:
    """The statement of the job ``name``; ``{other_job}`` in it stands for that job's result."""
    with open(os.path.join(FOLDER, f"{name}.sql")) as fh:
        return re.sub(r"\{(\w+)\}", lambda other: f"(\n{statement(other[1])})", fh.read())
