"""DuckDB SQL helpers shared by the ``*_sql`` modules. Each table is exposed as a view of the same name."""

from collections.abc import Iterable

from tabrisk.sources.schemas import DOUBLE, SCHEMAS


def table(name: str) -> str:
    """Build a subquery that reads a table and replaces NaN with null."""
    columns = (
        (
            f"CASE WHEN NOT isnan({field.name}) THEN {field.name} END AS {field.name}"
            if field.dataType == DOUBLE
            else field.name
        )
        for field in SCHEMAS[name]
    )
    return f"(SELECT {', '.join(columns)} FROM {name})"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each column for ``{c}`` in the template and join the results."""
    return separator.join(template.replace("{c}", column) for column in columns)


APPLICANTS = f"(SELECT DISTINCT * FROM {table('applications')})"
NEW_APPLICANTS = table("new_applications")
