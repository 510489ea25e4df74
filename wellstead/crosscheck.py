"""Reference DuckDB SQL for independently validating job results. The jobs themselves do not use it.

Each statement is stored in the ``sql`` directory next to its job and references tables by name.
"""

import re
from functools import cache
from pathlib import Path

from wellstead.plans.loads.setup import US_STATES_SQL


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def render_statement(name: str) -> str:
    """Return the named SQL, recursively replacing each ``${other}`` with the statement it names."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    sql = sql.replace("${us_states}", US_STATES_SQL)
    return re.sub(r"\$\{(\w+)\}", lambda match: render_statement(match[1]), sql)
