"""Reference SQL implementations of the jobs.

The files in each package's ``sql`` directory define a job's expected output in DuckDB SQL and are not designed to
scale. They serve as precise documentation, and the tests validate every job against its file.

A file declares its dependencies in a ``-- uses: a, b`` line and reads them as tables. ``:spaces`` expands to a string
of all Unicode whitespace characters, and ``:built_in_rules`` to the rows of the built-in keyword rules.
"""

from __future__ import annotations

import re
from pathlib import Path

from joblens.functions.text import SPACE_CHARACTERS
from joblens.starter_lookups import build_keyword_rules

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_WHITESPACE_SQL = (
    "(" + " || ".join(f"chr({ord(character)})" for character in SPACE_CHARACTERS) + ")"
)
_KEYWORD_RULES_SQL = "VALUES " + ", ".join(
    "({priority}, $${label}$$, $${pattern}$$)".format(**rule)
    for rule in build_keyword_rules()
)


def list_definition_names() -> list[str]:
    return sorted(_SQL_FILES)


def definition(name: str) -> str:
    """Build a self-contained query over the stored tables, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql.replace(":spaces", _WHITESPACE_SQL).replace(
            ":built_in_rules", _KEYWORD_RULES_SQL
        )

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
