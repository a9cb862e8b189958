"""DuckDB statements of what the queries return, over the input tables as views. Tests compare the two.

`{{name}}` in a statement stands for the statement or expression in `name.sql`, in parentheses.
`{{name: argument}}` also puts the argument wherever that file says `:value`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: ([^{}]+))?\}\}")


def has_statement(name: str) -> bool:
    """Whether SQL states this query's result."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """The self-contained SQL for a query."""
    return _INCLUDE_PATTERN.sub(
        _expand_include, _SQL_FILES[name].read_text(encoding="utf-8").strip()
    )


def _expand_include(include: re.Match[str]) -> str:
    name, argument = include.groups()
    included = load_statement(name)
    return f"({included if argument is None else included.replace(':value', f'({argument})')})"
