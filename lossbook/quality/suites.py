"""Data quality check suites for each warehouse layer."""

import re
from collections import ChainMap
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from lossbook.models import codes
from lossbook.models.book import Book
from lossbook.models.dimensions import AGE_BANDS
from lossbook.models.lineage import read_by
from lossbook.models.marts import AGING_BUCKETS
from lossbook.quality import rules
from lossbook.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    UniqueCombination,
    Expression,
    InRange,
    NonNegative,
    NotNull,
    Relationship,
    Rule,
    Unique,
    UniqueByHash,
    group_checks_by_key,
    count_group_violations,
)
from lossbook.session import SHUFFLE_CLEANUP_CONF, session_defaults, run_concurrently

# The report lists the policy history under the name of the job that backfills it.
_HISTORY_RELATION = "policy_history_replay"


class _BusinessRule(NamedTuple):
    find: Callable[..., DataFrame]
    tables: tuple[str, ...]
    settings: tuple[str, ...] = ()
    fails: str = "true"


_BUSINESS_RULES = {
    "check_earned_within_written": _BusinessRule(
        rules.earned_beyond_written, ("fct_premium_earned",)
    ),
    "check_loss_ratio_bounds": _BusinessRule(
        rules.loss_ratio_verdicts,
        ("loss_ratio_monthly",),
        settings=("min_credible_premium",),
        fails="verdict = 'FAIL'",
    ),
    "check_no_orphan_claims": _BusinessRule(
        rules.unresolved_claims, ("fct_claims", "dim_policy", "dim_customer")
    ),
    "check_policy_history_integrity": _BusinessRule(
        rules.history_faults, ("dim_policy",)
    ),
    "check_written_reconciles": _BusinessRule(
        rules.written_reconciliation,
        ("fct_premium_earned", "stg_premiums", "stg_policies"),
        fails="verdict = 'FAIL'",
    ),
}


class BookUnderTest:
    """Resolve a name used in a check to a book's relation or a business rule's violations."""

    def __init__(self, book: Book) -> None:
        self.book = book

    def __getitem__(self, name: str) -> DataFrame:
        dfs = [self.book[table] for table in _get_underlying_tables(name)]
        if rule := _BUSINESS_RULES.get(name):
            settings = [
                getattr(self.book.settings, setting) for setting in rule.settings
            ]
            return rule.find(*dfs, *settings).filter(rule.fails)
        return dfs[0]


def get_required_tables(check: Check) -> list[str]:
    """Return the feeds and models a check reads, starting with the one it validates."""
    return [table for name in check.reads for table in _get_underlying_tables(name)]


def get_required_columns(
    checks: Sequence[Check], table: str, columns: Sequence[str]
) -> list[str]:
    """Return the columns a table's checks reference, or all if a business rule reads the table."""
    table_checks = [check for check in checks if table in get_required_tables(check)]
    if any(isinstance(check, Rule) for check in table_checks):
        return list(columns)
    metrics = (metric for check in table_checks for metric in check.tallies(check.test))
    sql = " ".join(
        expr
        for metric in metrics
        for expr in (metric.condition, *metric.source.columns)
    )
    identifiers = set(re.findall(r"\w+", sql.lower()))
    return [name for name in columns if name.lower() in identifiers] or list(columns)


def persist_and_check(
    book: Book,
    tables: Sequence[str],
    persist: Callable[[str], object],
    checks: Sequence[Check],
) -> dict[Check, int]:
    """Persist the given tables of a book and return the violation count for each check.

    Each step starts as soon as its input tables are persisted, so checks on upstream tables use
    the cores left idle by downstream writes. A step's shuffle files are deleted when it finishes.
    """

    def run_step(step: str | tuple[Check, ...]) -> object:
        return (
            persist(step)
            if isinstance(step, str)
            else count_group_violations(step, BookUnderTest(book))
        )

    def get_dependencies(step: str | tuple[Check, ...]) -> Container[str]:
        if isinstance(step, str):
            return read_by(step)
        return {table for check in step for table in get_required_tables(check)}

    with session_defaults(book.spark, SHUFFLE_CLEANUP_CONF), book.in_small_tasks(
        *tables
    ):
        results = run_concurrently(
            book.spark,
            run_step,
            [*tables, *group_checks_by_key(checks)],
            after=get_dependencies,
        )
    violation_counts = ChainMap(*results[len(tables) :])
    return {check: violation_counts[check] for check in checks}


def _get_underlying_tables(name: str) -> tuple[str, ...]:
    if name in _BUSINESS_RULES:
        return _BUSINESS_RULES[name].tables
    return ("policy_snapshot",) if name == _HISTORY_RELATION else (name,)


def _key(relation: str, column: str) -> list[Check]:
    unique_check_cls = UniqueByHash if column.endswith("_sk") else Unique
    return [unique_check_cls(relation, column), NotNull(relation, column)]


def _amount_checks(relation: str, column: str) -> list[Check]:
    return [NotNull(relation, column), NonNegative(relation, column)]


POLICY_FEED_CHECKS = (
    *_key("product_lines", "product_line_code"),
    NotNull("policies", "policy_id"),
    *_key("stg_product_lines", "product_line_code"),
    AcceptedValues("stg_product_lines", "product_line_code", codes.PRODUCT_LINE_CODES),
    AcceptedValues("stg_product_lines", "line_of_business", codes.LINES_OF_BUSINESS),
    InRange("stg_product_lines", "target_loss_ratio", 0, 1.5),
    *_key("stg_customers", "customer_id"),
    AcceptedValues("stg_customers", "customer_type", codes.CUSTOMER_TYPES),
    NotNull("stg_customers", "state_code"),
    Expression("stg_customers", "state_code", "length(state_code) = 2"),
    *_key("stg_policies", "policy_id"),
    NotNull("stg_policies", "customer_id"),
    Relationship("stg_policies", "customer_id", "stg_customers"),
    NotNull("stg_policies", "product_line_code"),
    Relationship("stg_policies", "product_line_code", "stg_product_lines"),
    NotNull("stg_policies", "effective_date"),
    NotNull("stg_policies", "expiration_date"),
    Expression("stg_policies", "expiration_date", "expiration_date > effective_date"),
    *_amount_checks("stg_policies", "bound_annual_premium"),
    AcceptedValues("stg_policies", "sales_channel", codes.SALES_CHANNELS),
    *_key("stg_policy_changes", "change_id"),
    Relationship("stg_policy_changes", "policy_id", "stg_policies"),
    AcceptedValues("stg_policy_changes", "change_type", codes.CHANGE_TYPES),
)

TRANSACTION_FEED_CHECKS = (
    *_key("stg_premiums", "premium_id"),
    Relationship("stg_premiums", "policy_id", "stg_policies"),
    *_amount_checks("stg_premiums", "written_premium"),
    Expression(
        "stg_premiums", "coverage_end_date", "coverage_end_date > coverage_start_date"
    ),
    *_key("stg_claims", "claim_id"),
    # The claims system is known to send orphan records, which are excluded from the fact tables.
    Relationship("stg_claims", "policy_id", "stg_policies", severity=WARN),
    NotNull("stg_claims", "loss_date"),
    NotNull("stg_claims", "reported_date"),
    Expression("stg_claims", "reported_date", "reported_date >= loss_date"),
    AcceptedValues("stg_claims", "claim_status", codes.CLAIM_STATUSES),
    *_amount_checks("stg_claims", "case_reserve"),
    *_key("stg_claim_payments", "payment_id"),
    Relationship("stg_claim_payments", "claim_id", "stg_claims"),
    AcceptedValues("stg_claim_payments", "payment_type", codes.PAYMENT_TYPES),
    Expression(
        "stg_claim_payments",
        "payment_amount",
        "if(payment_type = 'RECOVERY', -payment_amount, payment_amount) >= 0",
        where="payment_type is not null",
    ),
)

INTERMEDIATE_CHECKS = (
    UniqueCombination("policy_versions", "policy_id+version_start_date+event_order"),
    *_key("policy_versions", "policy_event_sk"),
    *_amount_checks("policy_versions", "annual_premium"),
    AcceptedValues("policy_versions", "event_type", ("BIND", *codes.CHANGE_TYPES)),
    *_key("policy_state_as_of", "policy_id"),
    AcceptedValues("policy_state_as_of", "policy_status", codes.POLICY_STATUSES),
    NotNull("policy_state_as_of", "state_updated_at"),
    NotNull(_HISTORY_RELATION, "policy_id"),
    *_key(_HISTORY_RELATION, "version_id"),
    UniqueCombination("premium_earned_monthly", "premium_id+calendar_month"),
    *_amount_checks("premium_earned_monthly", "earned_premium"),
    *_key("claim_payment_totals", "claim_id"),
    *_key("claims_enriched", "claim_id"),
    NotNull("claims_enriched", "incurred_loss"),
)

DIMENSION_CHECKS = (
    *_key("dim_date", "date_key"),
    *_key("dim_date", "date_day"),
    InRange("dim_date", "iso_day_of_week", 1, 7),
    *_key("dim_customer", "customer_sk"),
    *_key("dim_customer", "customer_id"),
    AcceptedValues("dim_customer", "age_band", AGE_BANDS),
    NonNegative("dim_customer", "policy_count"),
    UniqueCombination("dim_policy", "policy_id+version_number"),
    *_key("dim_policy", "policy_version_sk"),
    NotNull("dim_policy", "policy_id"),
    Relationship("dim_policy", "customer_sk", "dim_customer"),
    AcceptedValues("dim_policy", "policy_status", codes.POLICY_STATUSES),
    *_amount_checks("dim_policy", "annual_premium"),
    NotNull("dim_policy", "effective_from"),
    Expression("dim_policy", "effective_to", "effective_to > effective_from"),
    NotNull("dim_policy", "is_current"),
)

FACT_CHECKS = (
    *_key("fct_claims", "claim_sk"),
    *_key("fct_claims", "claim_id"),
    NotNull("fct_claims", "policy_version_sk"),
    Relationship("fct_claims", "policy_version_sk", "dim_policy"),
    Relationship("fct_claims", "customer_sk", "dim_customer"),
    Relationship("fct_claims", "loss_date_key", "dim_date", "date_key"),
    AcceptedValues("fct_claims", "claim_status", codes.CLAIM_STATUSES),
    *_amount_checks("fct_claims", "case_reserve"),
    NotNull("fct_claims", "incurred_loss"),
    Expression(
        "fct_claims",
        "closed_date",
        "(is_open and closed_date is null)"
        " or (claim_status = 'CLOSED' and closed_date >= reported_date)",
    ),
    *_key("fct_claim_payments", "payment_sk"),
    *_key("fct_claim_payments", "payment_id"),
    Relationship("fct_claim_payments", "claim_id", "fct_claims"),
    AcceptedValues("fct_claim_payments", "payment_type", codes.PAYMENT_TYPES),
    NotNull("fct_claim_payments", "payment_amount"),
    UniqueCombination("fct_premium_earned", "policy_id+calendar_month"),
    *_key("fct_premium_earned", "premium_month_sk"),
    Relationship("fct_premium_earned", "customer_sk", "dim_customer"),
    Relationship("fct_premium_earned", "calendar_month", "dim_date", "date_day"),
    *_amount_checks("fct_premium_earned", "written_premium"),
    *_amount_checks("fct_premium_earned", "earned_premium"),
)

MART_CHECKS = (
    UniqueCombination("loss_ratio_monthly", "product_line_code+calendar_month"),
    *_key("loss_ratio_monthly", "loss_ratio_month_sk"),
    Relationship("loss_ratio_monthly", "product_line_code", "stg_product_lines"),
    NonNegative("loss_ratio_monthly", "written_premium"),
    NonNegative("loss_ratio_monthly", "earned_premium"),
    UniqueCombination("claims_aging", "product_line_code+aging_bucket"),
    *_key("claims_aging", "aging_sk"),
    AcceptedValues(
        "claims_aging", "aging_bucket", tuple(bucket.label for bucket in AGING_BUCKETS)
    ),
    *_amount_checks("claims_aging", "open_claim_count"),
    NonNegative("claims_aging", "case_reserve"),
)

BUSINESS_CHECKS = tuple(Rule("business", name) for name in _BUSINESS_RULES)

ALL_CHECKS = (
    *POLICY_FEED_CHECKS,
    *TRANSACTION_FEED_CHECKS,
    *INTERMEDIATE_CHECKS,
    *DIMENSION_CHECKS,
    *FACT_CHECKS,
    *MART_CHECKS,
    *BUSINESS_CHECKS,
)

STAGING_CHECKS = tuple(
    check for check in ALL_CHECKS if check.relation.startswith("stg_")
)


def override_severities(severities: Mapping[str, str]) -> list[Check]:
    """Return all checks with the given severity overrides applied.

    Args:
        severities: ERROR or WARN, keyed by relation or by check name (``relation.subject.test``).
            A check-level override takes precedence over a relation-level one.
    """
    valid_names = {
        name for check in ALL_CHECKS for name in (check.relation, check.name)
    }
    if unknown := (severities.keys() - valid_names) | (
        {*severities.values()} - {ERROR, WARN}
    ):
        raise ValueError(
            f"unknown relation, test or severity: {', '.join(sorted(unknown))}"
        )
    return [
        replace(
            c, severity=severities.get(c.name, severities.get(c.relation, c.severity))
        )
        for c in ALL_CHECKS
    ]
