"""Reference DuckDB SQL implementations of the queries, used to validate the Spark results.

Each package stores them in its ``sql`` directory. They use naive algorithms (a row per month,
every pair of windows), which are slow but share no optimizations with the Spark code.

In a statement, ``@name`` expands to another statement as a subquery, ``@name(yyyy-MM-dd)`` does
the same with a different calendar end date, and ``@calendar_end`` expands to the end date in use.
"""

import re
from functools import cache
from pathlib import Path

from factvintage.settings import DEFAULTS

_PLACEHOLDER = re.compile(r"@(\w+)(?:\((\d{4}-\d{2}-\d{2})\))?")


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_sql(name: str, calendar_end: str = str(DEFAULTS.calendar_end)) -> str:
    """Recursively expand a statement's placeholders so that it reads only the input tables."""

    def expand_placeholder(match: re.Match) -> str:
        target, calendar_end_override = match.groups()
        if target == "calendar_end":
            return f"DATE '{calendar_end}'"
        return f"(\n{render_sql(target, calendar_end_override or calendar_end)})"

    return _PLACEHOLDER.sub(expand_placeholder, sql_files()[name].read_text())
