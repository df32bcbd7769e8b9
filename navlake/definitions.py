"""Reference query definitions in DuckDB SQL, used to validate the Spark implementations.

Each definition is `sql/<name>.sql` in the package of the code it describes. It reads the input
tables by name, and `$other` expands to another definition as a subquery. Definitions favor
clarity over speed, and most use a different approach from the Spark code.
"""

from functools import cache
from pathlib import Path
from string import Template


def list_definition_names() -> set[str]:
    return set(_find_sql_files())


def load_definition(name: str) -> str:
    """Return the named definition as a self-contained SELECT statement."""
    return expand_definitions(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with that definition as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_definition(name)})" for name in template.get_identifiers()}
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
