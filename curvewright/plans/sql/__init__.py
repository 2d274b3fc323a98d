"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The SQL is not designed to scale and shares no code with the jobs, so tests can cross-check the two.
Each file is named after its job. It may start with ``-- uses: a, b as c`` to read other files'
results as tables, in that order. Intermediate queries that are not jobs live in ``steps``.
"""

from importlib.resources import files

USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the jobs that have reference SQL."""
    entries = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in entries if name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{query})" for alias, query in _collect_ctes(name, name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_ctes(name: str, alias: str) -> dict[str, str]:
    sql_dir = files(__name__) if name in names() else files(__name__) / "steps"
    query = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    if query.startswith(USES_DIRECTIVE):
        for dependency in (
            query.partition("\n")[0].removeprefix(USES_DIRECTIVE).split(",")
        ):
            tokens = dependency.split()
            ctes |= _collect_ctes(tokens[0], tokens[-1])
    return ctes | {alias: query}
