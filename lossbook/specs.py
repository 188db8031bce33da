"""Reference SQL for validating query results against a second engine.

Each package keeps one DuckDB ``SELECT`` per result in its ``sql`` directory. The statements are
written for clarity, not speed, and share no code with the Spark plans. A statement may reference
another by name, and may use ``$as_of``, the macros below as ``$name(argument, ...)``,
``$as_on(result, day)`` to evaluate a result at another as-of date, and ``$seen_on(result, day)``
to do the same using only rows loaded by that date. ``$swapping(result, relation, other)``
evaluates a result with the ``relation`` statement replaced by ``other``.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from lossbook.settings import DEFAULT_SETTINGS
from lossbook.sources.schemas import VERSIONED_FEEDS

_TRIM = "trim({0}, ' ' || chr(160))"
_MACROS = {
    "trim": _TRIM,
    "code": f"upper({_TRIM})",
    "dollars": "try_cast({0}::decimal(38, 0) * 0.01 as decimal(18, 2))",
    "total": "coalesce(sum({0}), 0)::decimal(18, 2)",
    "text": "coalesce({0}::varchar, '_null_')",
    "month": "date_trunc('month', {0})::date",
    "date": f"""case
        when regexp_matches({_TRIM}, '^0000|0000$') then null
        when regexp_full_match({_TRIM}, '\\d\\d\\d\\d-\\d\\d?-\\d\\d?')
            then try_strptime({_TRIM}, '%Y-%m-%d')
        when regexp_full_match({_TRIM}, '\\d\\d\\d\\d/\\d\\d?/\\d\\d?')
            then try_strptime({_TRIM}, '%Y/%m/%d')
        when regexp_full_match({_TRIM}, '\\d\\d?/\\d\\d?/\\d\\d\\d\\d')
            then try_strptime({_TRIM}, '%m/%d/%Y')
        end::date""",
    # DuckDB divides decimals as doubles, so exact ratios are computed on scaled integers.
    "ratio": """try_cast((sign({0}) * sign({1}) * (
        ((abs({0}) * 100000::decimal(20, 0))::hugeint * 20000
            + (abs({1}) * 100000::decimal(20, 0))::hugeint)
        // nullif((abs({1}) * 100000::decimal(20, 0))::hugeint * 2, 0)
        ))::decimal(30, 0) * 0.0001 as decimal(10, 4))""",
    "csv": """ifnull(if(regexp_matches({0}::varchar, '[,"\\r\\n]'),
        '"' || replace({0}::varchar, '"', '""') || '"', {0}::varchar), '')""",
}

# Row templates for (relation, subject, test, violations) and (relation, row count, control total).
_ROW_TEMPLATES = {
    "unique": """('{0}', '{1}', 'unique', (select count(*) from (
        select {1} from {0} where {1} is not null group by all having count(*) > 1)))""",
    "not_null": "('{0}', '{1}', 'not_null', (select count(*) - count({1}) from {0}))",
    "non_negative": "('{0}', '{1}', 'non_negative', (select count(*) from {0} where {1} < 0))",
    "accepted": """('{0}', '{1}', 'accepted', (
        select count(distinct {1}) from {0} where not list_contains(split({2}, '|'), {1})))""",
    "relationship": """('{0}', '{1}', 'relationship', (
        select count(child.{1}) from {0} child anti join {2} parent on child.{1} = parent.{3}))""",
    "summary": "('{0}', (select count(*) from {0}), (select sum({1})::decimal(18, 2) from {0}))",
}
_MACRO_PATTERN = re.compile(
    r"\$(?!seen_on|as_on|swapping)(\w+)\(((?:'[^']*'|[^()])*)\)"
)
_AS_OF_PATTERN = re.compile(r"\$(seen|as)_on\((\w+), ([\d-]+)\)")
_SWAP_PATTERN = re.compile(r"\$swapping\((\w+), (\w+), (\w+)\)")
_RELATION_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")
_RAW_FEED_PATTERN = re.compile(rf"\bfrom ({'|'.join(VERSIONED_FEEDS)})\b")


def build_spec_sql(name: str, extra_statements: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query for a result, over views named after the raw tables.

    Args:
        extra_statements: Additional SQL by name, which may reference or override built-in specs.
    """
    sql = _assemble_query(name, {**_load_statements(), **(extra_statements or {})})
    return sql.replace("$as_of", f"date '{DEFAULT_SETTINGS.as_of}'")


def list_spec_names() -> set[str]:
    """Return the names of all results that have a reference SQL statement."""
    return set(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _assemble_query(name: str, statements: Mapping[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _MACRO_PATTERN.sub(_expand_macro, statements[relation])
        for dependency in _RELATION_PATTERN.findall(sql):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = _SWAP_PATTERN.sub(
            _expand_swap_macro, _AS_OF_PATTERN.sub(_expand_as_of_macro, sql)
        )

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} as materialized (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"with {clauses}\nselect * from {name}"


def _expand_macro(call: re.Match) -> str:
    arguments = [part.strip() for part in call[2].split(",")]
    if call[1] in _ROW_TEMPLATES:
        return _ROW_TEMPLATES[call[1]].format(*arguments)
    return _MACROS[call[1]].format(*(f"({argument})" for argument in arguments))


def _expand_as_of_macro(call: re.Match) -> str:
    mode, name, as_of = call.groups()
    sql = _assemble_query(name, _load_statements())
    if mode == "seen":
        sql = _RAW_FEED_PATTERN.sub(
            r"from (select * from \1 where _loaded_at::date <= $as_of)", sql
        )
    return f"({sql})".replace("$as_of", f"date '{as_of}'")


def _expand_swap_macro(call: re.Match) -> str:
    name, relation, replacement = call.groups()
    return f"({_assemble_query(name, _load_statements() | {relation: _load_statements()[replacement]})})"
