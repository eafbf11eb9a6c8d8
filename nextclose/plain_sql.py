"""Single-node DuckDB reference queries for the jobs, using the default study.

The queries live in the ``sql`` directories next to the jobs, one file per result, and the tests
compare job output against them. They favour readability over performance. Two templating
conventions keep them short:

* ``-- uses: a, b`` makes ``a.sql`` and ``b.sql`` available as the CTEs ``a`` and ``b``.
* A line with ``<slot>`` is repeated for each slot (01, 02, ...). A line with ``<macro>`` (column
  name) or ``<Macro>`` (series name) is repeated for each headline macro series.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

from nextclose.jobs import JOB_PACKAGES
from nextclose.settings import Study


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by statement name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def plain_sql(name: str) -> str:
    """Build a self-contained query over the input tables for the named result."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_expand_statement(cte_name)}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the statement and its transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.*)$", sql_files()[name], re.MULTILINE)
    dependencies = (
        [
            dep
            for direct_dep in uses_match.group(1).split(", ")
            for dep in _resolve_dependencies(direct_dep)
        ]
        if uses_match
        else []
    )
    return list(dict.fromkeys([*dependencies, name]))


def _expand_statement(name: str) -> str:
    study, lines = Study(), []
    for line in sql_files()[name].splitlines():
        if "<slot>" in line:
            lines += [
                line.replace("<slot>", f"{slot + 1:02d}") for slot in range(study.slots)
            ]
        elif "<macro>" in line.lower():
            for series in study.macro_series:
                lines.append(
                    line.replace("<Macro>", series).replace("<macro>", series.lower())
                )
        else:
            lines.append(line)
    return "\n".join(lines)
