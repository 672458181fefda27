"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each `.sql` file is stored next to the job it describes and may select from other statements by
name. They share no code with the Spark jobs, and the tests compare the results of the two.
"""

import re
from pathlib import Path

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = [
            source
            for source in _SOURCE_TABLE_PATTERN.findall(sql_by_name[name])
            if source in sql_by_name
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        dep
                        for source in sources
                        for dep in resolve_dependencies(source)
                    ),
                    name,
                ]
            )
        )

    def inline_dependencies(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{sql_by_name[dep]})"
            for dep in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: inline_dependencies(name) for name in sql_by_name}
