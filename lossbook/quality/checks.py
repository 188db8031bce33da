"""Declarative data quality checks, run either to count violations or to list failing records.

All row-level checks on a relation are computed in a single aggregation, without shuffling rows.
Key-based checks are grouped by key, so a parent key is shuffled once for its uniqueness check and
all foreign key checks that reference it. Conditions are SQL strings, so suites can be declared
without a SparkSession.
"""

from abc import ABC, abstractmethod
from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, xxhash64

from lossbook.operators.grids import create_literal_df, union_by_name
from lossbook.operators.joins import lookup
from lossbook.session import run_concurrently
from lossbook.storage import checkpoint

PASS = "PASS"
WARN = "WARN"
ERROR = "ERROR"
SKIPPED = "SKIPPED"

_IDENTITY_COLUMNS = ("relation", "subject", "test")
_IDENTITY_SCHEMA = ", ".join(f"{field} string" for field in _IDENTITY_COLUMNS)


class Relations(Protocol):
    """Any object that looks up DataFrames by name, such as a dict or a ``Book``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class GroupingKey(NamedTuple):
    """A relation and the columns to group it by. Row-level checks have no grouping columns."""

    relation: str
    columns: tuple[str, ...] = ()


class CountSpec(NamedTuple):
    """A count of the rows matching ``condition`` for each key value, aliased as ``name``."""

    name: str
    source: GroupingKey
    condition: str


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column (``subject``) of a relation.

    Attributes:
        severity: Status to report if there are violations, ERROR or WARN.
        where: SQL predicate that filters the rows to check.
    """

    test: ClassVar[str]

    relation: str
    subject: str
    _: KW_ONLY
    severity: str = ERROR
    where: str = "true"

    @property
    def name(self) -> str:
        return f"{self.relation}.{self.subject}.{self.test}"

    @property
    def key(self) -> GroupingKey:
        """The grouping key. Checks with the same key share one aggregation."""
        return GroupingKey(self.reads[0])

    @property
    def reads(self) -> tuple[str, ...]:
        """The names of the input relations, starting with the one being validated."""
        return (self.relation,)

    def violations(self, relations: Relations) -> DataFrame:
        """Return the rows that fail the check."""
        df = relations[self.reads[0]]
        flagged_df, failure_condition = self.mark(df, relations)
        return flagged_df.filter(failure_condition).select(*df.columns)

    def mark(self, df: DataFrame, relations: Relations) -> tuple[DataFrame, str]:
        """Return ``df`` with any helper column added, and the SQL predicate for failing rows."""
        return df, self._in_scope()

    def is_ruled_out(self, relations: Relations) -> bool:
        """Return whether a pre-check, cheaper than a full count, proves there are no violations."""
        return False

    def tallies(self, name: str) -> list[CountSpec]:
        """Return the counts needed per key value, with this check's count aliased as ``name``."""
        return [CountSpec(name, self.key, self._in_scope())]

    def violations_in(self, name: str) -> str:
        """Return a SQL expression over the count columns that gives violations per key value."""
        return name

    @abstractmethod
    def _suspect(self) -> str:
        """Return a SQL predicate for failing rows, or for candidate rows in key-based checks."""

    def _in_scope(self) -> str:
        return f"({self._suspect()}) and ({self.where})"


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column has no nulls. Nulls pass all other single-column checks."""

    test = "not_null"

    def _suspect(self) -> str:
        return f"{self.subject} is null"


@dataclass(frozen=True)
class NonNegative(Check):
    """Check that the column has no negative values."""

    test = "non_negative"

    def _suspect(self) -> str:
        return f"{self.subject} < 0"


@dataclass(frozen=True)
class InRange(Check):
    """Check that the column is within inclusive bounds. Either bound may be omitted."""

    test = "range"

    low: float | None = None
    high: float | None = None

    def _suspect(self) -> str:
        bounds = {"<": self.low, ">": self.high}
        predicates = [
            f"{self.subject} {op} {val}"
            for op, val in bounds.items()
            if val is not None
        ]
        return " or ".join(predicates) or "false"


@dataclass(frozen=True)
class Expression(Check):
    """Check that a SQL condition never evaluates to false."""

    test = "expression"

    condition: str

    def _suspect(self) -> str:
        return f"not ({self.condition})"


@dataclass(frozen=True)
class Rule(Check):
    """Check a business rule. ``subject`` names the relation that contains its violations."""

    test = "rule"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.subject,)

    def _suspect(self) -> str:
        return "true"


@dataclass(frozen=True)
class _ValueCheck(Check):
    """Base class for checks that count rows grouped by column value."""

    @property
    def key(self) -> GroupingKey:
        return GroupingKey(self.relation, tuple(self.subject.split("+")))

    def _suspect(self) -> str:
        return f"{self.subject} is not null"

    def _key(self) -> str:
        return f"string({self.subject})"

    def _match(self, df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, str]:
        flag_col = f"_found_{len(df.columns)}"
        keyed_df = df.selectExpr("*", f"{self._key()} as _key")
        failing_keys_df = checkpoint(keys_df.selectExpr("_key", f"true as {flag_col}"))
        return (
            lookup(keyed_df, failing_keys_df, ["_key"], hot="sample").drop("_key"),
            flag_col,
        )


@dataclass(frozen=True)
class AcceptedValues(_ValueCheck):
    """Check that the column contains only ``values``. Each distinct invalid value counts once."""

    test = "accepted"

    values: tuple[str, ...]

    def violations_in(self, name: str) -> str:
        return f"int({name} > 0)"

    def _suspect(self) -> str:
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'") for value in self.values
        )
        in_list = "', '".join(escaped)
        return f"{self.subject} not in ('{in_list}')"


@dataclass(frozen=True)
class Unique(_ValueCheck):
    """Check that the column has no duplicates. Each duplicated value counts once."""

    test = "unique"

    def violations_in(self, name: str) -> str:
        return f"int({name} > 1)"

    def mark(self, df: DataFrame, relations: Relations) -> tuple[DataFrame, str]:
        keys_df = (
            relations[self.relation]
            .filter(self._in_scope())
            .selectExpr(f"{self._key()} as _key")
        )
        flagged_df, flag_col = self._match(
            df, keys_df.groupBy("_key").count().filter("count > 1")
        )
        return flagged_df, f"{self._in_scope()} and {flag_col}"


@dataclass(frozen=True)
class UniqueByHash(Unique):
    """A ``Unique`` check for long, incompressible values such as surrogate keys.

    Shuffles 8-byte hashes instead of the values, and compares values only if a hash is duplicated.
    """

    def is_ruled_out(self, relations: Relations) -> bool:
        df = relations[self.relation].filter(self._in_scope())
        duplicate_hashes_df = (
            df.groupBy(xxhash64(self.subject)).count().filter("count > 1")
        )
        return not duplicate_hashes_df.count()


@dataclass(frozen=True)
class UniqueCombination(Unique):
    """Check that a composite key, written ``a+b``, is unique. Nulls are treated as equal."""

    test = "combination"

    def _suspect(self) -> str:
        return "true"

    def _key(self) -> str:
        # Escape commas and prefix non-null values so that distinct combinations never collide.
        parts = (
            f"ifnull('=' || replace(string({name}), ',', ',,'), '-')"
            for name in self.subject.split("+")
        )
        return f"concat_ws(',', {', '.join(parts)})"


@dataclass(frozen=True)
class Relationship(_ValueCheck):
    """Check that each foreign key exists in the parent's ``field``, which defaults to ``subject``."""

    test = "relationship"

    parent: str
    field: str | None = None

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.relation, self.parent)

    @property
    def key(self) -> GroupingKey:
        return GroupingKey(self.parent, (self.field or self.subject,))

    def mark(self, df: DataFrame, relations: Relations) -> tuple[DataFrame, str]:
        # Join back only the orphaned keys. As long as they are few enough to broadcast, this
        # avoids shuffling the child rows of a hot parent key.
        parent_keys_df = relations[self.parent].selectExpr(
            f"string({self.key.columns[0]}) as _key"
        )
        child_keys_df = (
            relations[self.relation].selectExpr(f"{self._key()} as _key").distinct()
        )
        flagged_df, flag_col = self._match(
            df, child_keys_df.join(parent_keys_df, "_key", "left_anti")
        )
        return flagged_df, f"{self._in_scope()} and {flag_col}"

    def tallies(self, name: str) -> list[CountSpec]:
        child_spec = CountSpec(
            name, GroupingKey(self.relation, (self.subject,)), self._in_scope()
        )
        return [CountSpec("parents", self.key, "true"), child_spec]

    def violations_in(self, name: str) -> str:
        return f"if(parents = 0, {name}, 0)"


def run_checks(checks: Sequence[Check], relations: Relations) -> DataFrame:
    """Run the checks and return one row per check with its violation count and status."""
    spark = relations[checks[0].reads[0]].sparkSession
    return build_check_report(spark, checks, count_violations(checks, relations))


def count_violations(checks: Sequence[Check], relations: Relations) -> dict[Check, int]:
    """Count violations per check, with one job per key. The relations should be materialized."""
    spark = relations[checks[0].reads[0]].sparkSession
    group_counts = run_concurrently(
        spark,
        lambda group: count_group_violations(group, relations),
        group_checks_by_key(checks),
    )
    return dict(ChainMap(*group_counts))


def group_checks_by_key(checks: Sequence[Check]) -> list[tuple[Check, ...]]:
    """Group the checks by key so that each group can share one aggregation."""
    groups = defaultdict(list)
    for check in checks:
        groups[check.key].append(check)
    return list(map(tuple, groups.values()))


def count_group_violations(
    group: Sequence[Check], relations: Relations
) -> dict[Check, int]:
    """Count violations for a group of checks that share a key."""
    if len(group) == 1 and group[0].is_ruled_out(relations):
        return {group[0]: 0}
    checks_by_alias = {f"test_{index}": check for index, check in enumerate(group)}
    specs = {
        spec
        for alias, check in checks_by_alias.items()
        for spec in check.tallies(alias)
    }
    sum_exprs = (
        f"ifnull(sum({check.violations_in(alias)}), 0)"
        for alias, check in checks_by_alias.items()
    )
    (counts_row,) = (
        _aggregate_counts(sorted(specs), relations).selectExpr(*sum_exprs).collect()
    )
    return dict(zip(group, counts_row, strict=True))


def build_check_report(
    spark: SparkSession, checks: Sequence[Check], violation_counts: Mapping[Check, int]
) -> DataFrame:
    """Build the report that ``run_checks`` returns. Checks without a count are SKIPPED."""

    def build_report_row(check: Check) -> dict:
        count = violation_counts.get(check)
        status = SKIPPED if count is None else check.severity if count else PASS
        return _get_check_identity(check) | {"violations": count, "status": status}

    schema = f"{_IDENTITY_SCHEMA}, violations bigint, status string"
    return create_literal_df(spark, map(build_report_row, checks), schema)


def has_errors(report_df: DataFrame) -> bool:
    """Return whether any error-level check failed. Warnings do not count as errors."""
    return not report_df.filter(col("status") == ERROR).isEmpty()


def get_failing_records(checks: Sequence[Check], relations: Relations) -> DataFrame:
    """Return one row per single-column check and failing record, with the invalid value.

    The first column of each relation is used as the record ID.
    """

    def get_relation_failures(name: str) -> DataFrame:
        df, failure_exprs = relations[name], []
        id_expr = f"string({df.columns[0]}) as record_id"
        for index, check in enumerate(checks):
            if check.relation == name:
                df, failure_condition = check.mark(df, relations)
                value_expr = f"string({check.subject}) as failed_value"
                failure_exprs.append(
                    f"if({failure_condition}, struct({index} as number, {id_expr}, {value_expr}), null)"
                )
        return df.selectExpr(f"inline(array({', '.join(failure_exprs)}))").filter(
            "number is not null"
        )

    spark = relations[checks[0].relation].sparkSession
    failures_df = union_by_name(
        run_concurrently(
            spark, get_relation_failures, dict.fromkeys(c.relation for c in checks)
        )
    )
    metadata_df = create_literal_df(
        spark,
        (
            _get_check_identity(c) | {"number": i, "severity": c.severity}
            for i, c in enumerate(checks)
        ),
        f"{_IDENTITY_SCHEMA}, number int, severity string",
    )
    return failures_df.join(metadata_df, "number").select(
        *_IDENTITY_COLUMNS, "record_id", "failed_value", "severity"
    )


def _aggregate_counts(specs: Sequence[CountSpec], relations: Relations) -> DataFrame:
    """Return one row per key value with a count column per spec, scanning each source once."""
    specs_by_source = defaultdict(list)
    for spec in specs:
        specs_by_source[spec.source].append(spec)
    key_cols = [f"key_{index}" for index in range(len(specs[0].source.columns))]

    def select_keys_and_flags(source: GroupingKey) -> DataFrame:
        source_specs = specs_by_source[source]
        # Cast keys from multiple relations to strings, since their types may differ.
        key_template = "string({}) as {}" if len(specs_by_source) > 1 else "{} as {}"
        filtered_df = relations[source.relation].filter(
            " or ".join(f"({s.condition})" for s in source_specs)
        )
        flag_exprs = (f"{spec.condition} as {spec.name}" for spec in source_specs)
        return filtered_df.selectExpr(
            *map(key_template.format, source.columns, key_cols), *flag_exprs
        )

    count_exprs = (count_if(spec.name).alias(spec.name) for spec in specs)
    return (
        union_by_name(map(select_keys_and_flags, specs_by_source))
        .groupBy(*key_cols)
        .agg(*count_exprs)
    )


def _get_check_identity(check: Check) -> dict[str, str]:
    return {field: getattr(check, field) for field in _IDENTITY_COLUMNS}
