"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark results.

The statements favour clarity over scalability and deliberately use different algorithms from the
Spark code: recursion for queues, joins for votes and all-pairs comparison for links. Each ``<name>.sql``
is a single SELECT over the source tables. It can also reference other files as tables by declaring
them as dependencies on its first line:

    -- uses: far_readings, pair_fifo
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the named SQL statement, prepending its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
