"""Reference queries in plain DuckDB SQL, run against a snapshot's tables to verify results independently.

The statements live in the ``sql`` folder next to the code they verify. They favour simple forms, such as self-joins
and global windows, over scalable ones. A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the named statement exists. Estimates, models and random data have no reference SQL."""
    return name in _statement_files()


def load_plain_sql(name: str) -> str:
    """Load the named statement and recursively expand its subquery placeholders."""
    template = _statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_plain_sql(match[1])})", template
    )
