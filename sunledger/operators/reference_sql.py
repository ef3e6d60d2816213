"""Reference SQL of the queries, as plain DuckDB-dialect SELECT statements.

Each statement reads the base tables by name (``sites``, ``contracts``,
``incidents``, ``readings``) and states what its query returns, with the
same default parameters.  Files whose name starts with an underscore are
shared fragments, not queries.  They serve as an independent check of the Spark
operators.  ``@name@`` inside a statement stands for another statement,
inlined as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_MARKER = re.compile(r"@([a-z_0-9]+)@")


def names() -> list[str]:
    """Names of all statements."""
    folder = resources.files("sunledger.operators") / "sql"
    return sorted(
        p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def statement(name: str) -> str:
    """The statement for a query, with referenced statements inlined."""
    raw = (resources.files("sunledger.operators") / "sql" / f"{name}.sql").read_text()
    return _MARKER.sub(lambda m: statement(m.group(1)).replace("ORDER BY system_id, year, month", ""), raw)
