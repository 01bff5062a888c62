"""DuckDB SQL reference implementations of the queries, written for clarity rather than performance.

Each file contains one ``SELECT``. It may read the input tables and the results of other files, which it declares as
dependencies with ``-- uses: a, b`` on the first line.
"""

from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a self-contained statement for each SQL file in this package and ``extra_dirs``, keyed by file stem."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        file.stem: file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.glob("*.sql"))
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        first_line = sql_by_name[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return {name: direct_deps} | {
            key: value
            for dep in direct_deps
            for key, value in build_dependency_graph(dep).items()
        }

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in TopologicalSorter(
                build_dependency_graph(name)
            ).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
