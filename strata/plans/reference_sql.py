"""Reference SQL kept beside the jobs: plain DuckDB-dialect statements that
state what a job returns, used to test the Spark jobs on small tables.

Each statement reads the source tables by their plain names
(``listens``, ``user_changes`` ...); ``{name}`` stands for the statement of that name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return with_statements(files("strata.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8"))


def with_statements(text: str) -> str:
    """``text`` with each ``{name}`` replaced by the statement of that name."""
    return re.sub(r"\{(\w+)\}", lambda m: reference_sql(m[1]), text)


def available() -> list[str]:
    folder = files("strata.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
