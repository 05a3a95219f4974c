"""Reference DuckDB SQL that defines each query's expected result, for testing the Spark implementations.

Each statement is stored in the `sql` directory of its query's package. It may use the snapshot tables, the CTEs
defined in `sql/common.sql`, and the parsing macros `day_of`, `instant_of` and `number_of` on a string column.
"""

from __future__ import annotations

import re
from importlib.resources import files

_TEXT_RULES = {
    "day_of": r"""CASE
        WHEN regexp_full_match($text, '\d{4}') THEN TRY_CAST($text || '-1-1' AS DATE)
        WHEN regexp_full_match($text, '\d{4}-\d\d?') THEN TRY_CAST($text || '-1' AS DATE)
        ELSE TRY_CAST(regexp_extract($text, '^(\d{4}-\d\d?-\d\d?)($|[T ])', 1) AS DATE) END""",
    "instant_of": r"""CASE
        WHEN regexp_full_match($text, '\d{4}-\d\d-\d\d') THEN TRY_CAST($text || 'T00:00:00Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match($text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN TRY_CAST($text || if(regexp_matches($text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ) END""",
    "number_of": r"""CASE
        WHEN regexp_full_match($text, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?')
        THEN TRY_CAST($text AS DOUBLE) END""",
}
_ASCII_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_RULE_CALL = re.compile(rf"({'|'.join(_TEXT_RULES)})\((\w+)\)")


def spec_names(package: str) -> list[str]:
    """Return the names of the queries in `package` that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql") for entry in (files(package) / "sql").iterdir()
    )


def get_spec(package: str, name: str) -> str:
    """Return the self-contained reference SQL for a query."""
    return expand_statement(_read(package, name))


def expand_statement(statement: str) -> str:
    """Prepend the shared CTEs to `statement` and expand the parsing macros."""
    return _RULE_CALL.sub(
        _expand_rule_call,
        f"WITH {_read(__package__, 'common')}SELECT * FROM (\n{statement})",
    )


def _read(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _expand_rule_call(call: re.Match[str]) -> str:
    rule, column = call.groups()
    return _TEXT_RULES[rule].replace("$text", f"trim({column}, {_ASCII_WHITESPACE})")
