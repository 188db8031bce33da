"""The model DAG for a book of business, built over one set of source feeds."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from lossbook.functions.text import trimmed
from lossbook.models import claims, dimensions, marts, policies, premiums, staging
from lossbook.models.lineage import ancestors, read_by
from lossbook.operators.dedupe import latest_per_key_before_and_after
from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import fits_broadcast, estimate_task_count
from lossbook.operators.skew import IS_HOT, HotKeys, KeySet, find_hot_keys
from lossbook.session import (
    INITIAL_PARTITIONS_CONF,
    SMALL_TASKS_CONF,
    session_defaults,
    run_concurrently,
)
from lossbook.settings import DEFAULT_SETTINGS, Settings
from lossbook.sources.feeds import Feeds, is_loaded_by
from lossbook.sources.schemas import FEEDS, LOADED_AT, PARENT_FEEDS, id_column
from lossbook.storage import checkpoint


class Book:
    """Exposes each model as a DataFrame whose plan is built lazily on first access.

    By default a model's lineage extends to the raw feeds. Once a relation has been materialised,
    ``use_stored`` makes subsequently planned models read the materialised copy.
    """

    def __init__(self, feeds: Feeds, settings: Settings = DEFAULT_SETTINGS) -> None:
        self.spark = feeds.spark
        self.feeds = feeds
        self.settings = settings
        self._stored: set[str] = set()
        self._hot_parents: dict[str, HotKeys] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Book":
        """Return ``source`` if it is a book, else a default book over ``Feeds.from_parquet``."""
        return (
            source
            if isinstance(source, Book)
            else cls(Feeds.from_parquet(spark, source))
        )

    def __getitem__(self, relation: str) -> DataFrame:
        """Look up a raw feed or a model by name."""
        return self.feeds[relation] if relation in FEEDS else getattr(self, relation)

    def as_seen_on(self, as_of: date) -> "Book":
        """Return a point-in-time view of the book, using only the rows loaded by ``as_of``."""
        return Book(self.feeds.loaded_by(as_of), self.settings.at(as_of))

    def then_and_now(self, as_of: date) -> tuple["Book", "Book"]:
        """Return the ``as_seen_on`` and current books; a plan using both stages premiums once."""
        previous = self.as_seen_on(as_of)
        if self._stored:
            return previous, self
        current = Book(self.feeds, self.settings)
        feed = "premiums"
        cleaned_df = staging.clean_feed(feed, self.feeds[feed])
        previous.stg_premiums, current.stg_premiums = latest_per_key_before_and_after(
            cleaned_df, [id_column(feed)], [LOADED_AT], is_loaded_by(feed, as_of)
        )
        return previous, current

    def on_tables(self, tables: Mapping[str, DataFrame]) -> "Book":
        """Return a new book that reads these materialised tables and reuses no cached plans."""
        book = Book(self.feeds, self.settings)
        for name, df in tables.items():
            book.use_stored(name, df)
        return book

    def staged(self, feed: str, *columns: str) -> DataFrame:
        """Return the id and the given columns of ``stg_<feed>``, computing only what they need."""
        if self.is_stored(f"stg_{feed}"):
            return self[f"stg_{feed}"].select(id_column(feed), *columns)
        return staging.stage_feed(feed, self.feeds[feed], columns)

    def hot_parents(self, feed: str) -> HotKeys:
        """Return a large feed's hot (skewed) parent keys, found by sampling only that column."""
        if feed not in self._hot_parents:
            df = self.stored_or(f"stg_{feed}", feed)
            parent_key = id_column(PARENT_FEEDS[feed])
            parent_ids = df.select(trimmed(parent_key).alias(parent_key))
            self._hot_parents[feed] = (
                None if fits_broadcast(df) else find_hot_keys(parent_ids, [parent_key])
            )
        return self._hot_parents[feed]

    @cached_property
    def hot_claimants(self) -> HotKeys:
        """Hot customer keys for claims: customers with many policies or a policy with many claims."""
        hot_key_sets = (self.hot_parents(feed) for feed in ("policies", "claims"))
        hot_holders = [
            keys.flag(self.policy_holders).filter(IS_HOT)
            for keys in hot_key_sets
            if keys
        ]
        return (
            KeySet.of(union_by_name(hot_holders), ["customer_id"])
            if hot_holders
            else None
        )

    def in_known_lines(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose product line exists in ``stg_product_lines``."""
        matched_df = df.join(self.stg_product_lines, "product_line_code", "left_semi")
        return matched_df.select(*df.columns)

    def derived_columns(self, relation: str) -> dict[str, Column]:
        """Return the model's derived columns that are cheaper to recompute than to shuffle."""
        return (
            premiums.premium_surrogate_keys()
            if relation == "fct_premium_earned"
            else {}
        )

    def is_stored(self, relation: str) -> bool:
        return relation in self._stored

    def stored_or(self, relation: str, fallback: str) -> DataFrame:
        """Return ``relation`` if materialised, else ``fallback``, for callers that accept either."""
        return self[relation if self.is_stored(relation) else fallback]

    def use_stored(self, relation: str, df: DataFrame) -> None:
        setattr(self, relation, df)
        self._stored.add(relation)

    def in_small_tasks(self, *tables: str) -> AbstractContextManager[None]:
        """Return a context that keeps tasks small by scaling partitions with the tables' feeds."""
        feeds = {name for table in tables for name in ancestors(table) if name in FEEDS}
        task_counts = (
            estimate_task_count(self.stored_or(f"stg_{feed}", feed)) for feed in feeds
        )
        num_tasks = max(filter(None, task_counts), default=None)
        partition_conf = {INITIAL_PARTITIONS_CONF: str(num_tasks)} if num_tasks else {}
        return session_defaults(self.spark, SMALL_TASKS_CONF | partition_conf)

    def checkpoint(self, *relations: str) -> "Book":
        """Materialise these relations so that downstream plans do not recompute them.

        They run concurrently, but each waits for any of its dependencies listed before it.
        """
        pending = [name for name in relations if not self.is_stored(name)]
        with self.in_small_tasks(*pending):
            run_concurrently(self.spark, self.hold, pending, after=read_by)
        return self

    def hold(self, relation: str, columns: Sequence[str] = ()) -> None:
        """Checkpoint a relation for the session, without ``derived_columns``, and use that copy.

        Args:
            columns: The columns needed downstream. Defaults to all columns.
        """
        df = self[relation]
        derived = self.derived_columns(relation)
        columns = columns or df.columns
        checkpointed_df = checkpoint(
            df.drop(*derived) if derived else df.select(*columns)
        )
        self.use_stored(relation, checkpointed_df.withColumns(derived).select(*columns))

    # Staging

    @cached_property
    def stg_product_lines(self) -> DataFrame:
        return staging.clean_product_lines(self.feeds["product_lines"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._staged("customers")

    @cached_property
    def stg_policies(self) -> DataFrame:
        return self._staged("policies")

    @cached_property
    def stg_policy_changes(self) -> DataFrame:
        return self._staged("policy_changes")

    @cached_property
    def stg_premiums(self) -> DataFrame:
        return self._staged("premiums")

    @cached_property
    def stg_claims(self) -> DataFrame:
        return self._staged("claims")

    @cached_property
    def stg_claim_payments(self) -> DataFrame:
        return self._staged("claim_payments")

    @cached_property
    def claim_headers(self) -> DataFrame:
        """All cleaned claim headers, including superseded versions."""
        return staging.clean_claims(self.feeds["claims"])

    # Policies

    @cached_property
    def policy_versions(self) -> DataFrame:
        hot_keys = self.hot_parents("policy_changes")
        return policies.policy_versions(
            self.stg_policies, self.stg_policy_changes, hot_keys
        )

    @cached_property
    def policy_holders(self) -> DataFrame:
        """Each staged policy's customer and product line, the only attributes most facts need."""
        return self.staged("policies", "customer_id", "product_line_code")

    @cached_property
    def policy_timeline(self) -> DataFrame:
        return policies.policy_timeline(self.stg_policies, self.stg_policy_changes)

    @cached_property
    def policy_cover(self) -> DataFrame:
        """Staged policies with their cancellation dates."""
        return self._with_cancellation_date(self.stg_policies)

    @cached_property
    def policy_state_as_of(self) -> DataFrame:
        return policies.policy_state_as_of(self.policy_timeline, self.settings.as_of)

    @cached_property
    def policy_snapshot(self) -> DataFrame:
        """The policy history, replayed month by month unless a materialised copy is in use."""
        start = self.settings.history_start
        end = self.settings.as_of
        return policies.build_policy_history(self.policy_timeline, start, end)

    # Premium

    @cached_property
    def billed_installments(self) -> DataFrame:
        coverage = self._with_cancellation_date(self.policy_holders)
        return premiums.billed_installments(
            self.stg_premiums, coverage, self.hot_parents("premiums")
        )

    @cached_property
    def premium_pieces(self) -> DataFrame:
        return premiums.premium_pieces(self.billed_installments, self.settings.as_of)

    @cached_property
    def premium_earned_monthly(self) -> DataFrame:
        return premiums.premium_earned_monthly(self.premium_pieces)

    @cached_property
    def installment_schedule(self) -> DataFrame:
        return premiums.installment_schedule(self.policy_timeline, self.settings.as_of)

    # Claims

    @cached_property
    def valid_claims(self) -> DataFrame:
        policy_details = self.staged("policies", *claims.POLICY_DETAILS)
        hot_keys = self.hot_parents("claims")
        return claims.valid_claims(
            self.stg_claims, policy_details, self.settings.as_of, hot_keys
        )

    @cached_property
    def claim_lines(self) -> DataFrame:
        """Each valid claim's policy and product line, the only attributes its payments need."""
        return self._reported_claims()

    @cached_property
    def claim_payment_totals(self) -> DataFrame:
        return claims.claim_payment_totals(self.stg_claim_payments, self.settings.as_of)

    @cached_property
    def claims_enriched(self) -> DataFrame:
        return claims.claims_enriched(self.valid_claims, self.claim_payment_totals)

    # Star schema

    @cached_property
    def dim_date(self) -> DataFrame:
        start = self.settings.calendar_start
        end = self.settings.calendar_end
        return dimensions.dim_date(self.spark, start, end)

    @cached_property
    def dim_customer(self) -> DataFrame:
        policies_df = self.staged(
            "policies", "customer_id", "product_line_code", "effective_date"
        )
        return dimensions.dim_customer(
            self.stg_customers, policies_df, self.settings.as_of
        )

    @cached_property
    def dim_policy(self) -> DataFrame:
        return policies.dim_policy(self.policy_snapshot, self.stg_product_lines)

    @cached_property
    def fct_premium_earned(self) -> DataFrame:
        coverage = self._with_cancellation_date(self.policy_holders)
        hot_keys = self.hot_parents("premiums")
        return premiums.build_premium_fact(
            self.stg_premiums, coverage, self.settings.as_of, hot_keys
        )

    @cached_property
    def fct_claims(self) -> DataFrame:
        return claims.fct_claims(
            self.claims_enriched, self.dim_policy, self.hot_parents("claims")
        )

    @cached_property
    def fct_claim_payments(self) -> DataFrame:
        valid_claims = self.stored_or("claims_enriched", "claim_lines")
        hot_keys = self.hot_parents("claim_payments")
        return claims.fct_claim_payments(
            self.stg_claim_payments, valid_claims, hot_claims=hot_keys
        )

    # Marts

    @cached_property
    def loss_ratio_monthly(self) -> DataFrame:
        if self.is_stored("fct_claims"):
            losses = marts.losses_from_facts(self.fct_claim_payments, self.fct_claims)
        else:
            valid_claims = self._reported_claims("loss_date", "case_reserve")
            losses = marts.losses_from_claims(
                valid_claims, self.stg_claim_payments, self.settings.as_of
            )
        premium = self.stored_or("fct_premium_earned", "premium_earned_monthly")
        period = self.settings.report_period
        return marts.loss_ratio_monthly(
            premium, losses, self.stg_product_lines, *period
        )

    @cached_property
    def claims_aging(self) -> DataFrame:
        claims_df = self.stored_or("fct_claims", "claims_enriched")
        return marts.claims_aging(
            claims_df, self.stg_product_lines, self.settings.as_of
        )

    def _staged(self, feed: str) -> DataFrame:
        return staging.stage_feed(feed, self.feeds[feed])

    def _with_cancellation_date(self, df: DataFrame) -> DataFrame:
        changes = self.staged(
            "policy_changes", "policy_id", "change_effective_date", "change_type"
        )
        return policies.with_cancellation_date(df, changes)

    def _reported_claims(self, *columns: str) -> DataFrame:
        headers = self.staged("claims", "policy_id", "reported_date", *columns)
        hot_keys = self.hot_parents("claims")
        return claims.get_reported_claims(
            headers, self.policy_holders, self.settings.as_of, hot_keys
        )


# Query input: a directory of Parquet feeds (read with the default settings) or an existing book.
Source = str | Book
