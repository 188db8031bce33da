"""Outlier detection: rank claims for investigation by their deviation from their peer group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    get,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from lossbook.models.book import Book
from lossbook.operators.joins import as_of_join, lookup
from lossbook.operators.sequences import row_number, scan
from lossbook.operators.skew import HotKeys
from lossbook.storage import checkpoint

SIGNAL_COLUMNS = (
    "late_report",
    "soon_after_new_terms",
    "new_customer",
    "large_loss",
    "reserve_swing",
    "many_payments",
)

# Lower bound on the z-score denominator, in log units. Prevents one extra day or payment from
# getting an extreme score in a low-variance peer group.
_MIN_SPREAD = 0.5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_SKETCH_ACCURACY = 1000


def compute_claim_signals(
    claims: DataFrame,
    headers: DataFrame,
    timeline: DataFrame,
    customers: DataFrame,
    hot_policies: HotKeys = None,
    hot_customers: HotKeys = None,
) -> DataFrame:
    """Compute log-scaled risk signals for each valid claim. Higher values are more suspicious.

    The signals cover timing (late reporting, a loss soon after issuance or an endorsement, a loss
    soon after the customer joined), loss size, the range of open reserves, and payment count.
    """
    open_reserve = when(col("case_reserve") > 0, col("case_reserve"))
    reserve_swings = headers.groupBy("claim_id").agg(
        (log(F.max(open_reserve)) - log(F.min(open_reserve))).alias("reserve_swing")
    )
    policy_versions = timeline.select(
        "policy_id",
        "version_start_date",
        col("version_start_date").alias("terms_since"),
    )
    enriched = claims.join(reserve_swings, "claim_id", "left")
    date_cols = ("loss_date", "version_start_date")
    enriched = as_of_join(
        enriched, policy_versions, ["policy_id"], *date_cols, hot_policies
    )
    customer_start_dates = customers.select("customer_id", "customer_since_date")
    return lookup(
        enriched, customer_start_dates, ["customer_id"], hot=hot_customers
    ).select(
        "claim_id",
        "policy_id",
        "product_line_code",
        "cause_of_loss",
        "incurred_loss",
        _log_scale(col("days_to_report")).alias("late_report"),
        (-_log_scale(datediff("loss_date", "terms_since"))).alias(
            "soon_after_new_terms"
        ),
        (-_log_scale(datediff("loss_date", "customer_since_date"))).alias(
            "new_customer"
        ),
        _log_scale(col("incurred_loss")).alias("large_loss"),
        "reserve_swing",
        _log_scale(col("payment_count")).alias("many_payments"),
    )


def signals_of_book(book: Book) -> DataFrame:
    """Run ``compute_claim_signals`` on a book's valid claims."""
    tables = (
        book.claims_enriched,
        book.claim_headers,
        book.policy_timeline,
        book.stg_customers,
    )
    return compute_claim_signals(
        *tables, book.hot_parents("claims"), book.hot_claimants
    )


def claim_outlier_scores(signals: DataFrame, min_peers: int = 30) -> DataFrame:
    """Score claims with ``score_against_peers`` and rank them by score within each line."""
    scored = score_against_peers(signals, min_peers)
    sort_keys = [-col("outlier_score"), "claim_id"]
    return scan(
        checkpoint(scored),
        ["product_line_code"],
        sort_keys,
        {"rank_in_line": row_number()},
    )


def score_against_peers(signals: DataFrame, min_peers: int = 30) -> DataFrame:
    """Score each claim against the claims with the same product line and cause of loss.

    Each signal is converted to a robust z-score using the peer median and interquartile range, so
    outliers do not distort the baseline. Causes with fewer than ``min_peers`` claims fall back to
    the whole line. Negative z-scores are clipped to 0: ``outlier_score`` is the L2 norm of the
    result and ``main_reason`` names its largest component. Null signals score 0.
    """
    line_key = struct("product_line_code")
    cause_key = struct("product_line_code", "cause_of_loss")
    claims = checkpoint(signals).withColumns({"line": line_key, "cause": cause_key})

    def compute_peer_stats(peer_key: str) -> DataFrame:
        quartiles = (
            percentile_approx(name, [0.25, 0.5, 0.75], _SKETCH_ACCURACY).alias(name)
            for name in SIGNAL_COLUMNS
        )
        summary = struct(count("*").alias("peer_count"), *quartiles)
        return claims.groupBy(peer_key).agg(summary.alias(f"{peer_key}_norms"))

    def clipped_z_score(name: str) -> Column:
        q1, median, q3 = (get(col("norms")[name], i) for i in range(3))
        spread = greatest((q3 - q1) / _NORMAL_IQR, lit(_MIN_SPREAD))
        return greatest((col(name) - median) / spread, lit(0.0))

    cause_stats = compute_peer_stats("cause").filter(
        col("cause_norms.peer_count") >= min_peers
    )
    top_signal = greatest(
        *(
            struct(col(name).alias("z"), lit(name).alias("name"))
            for name in SIGNAL_COLUMNS
        )
    )
    claims_with_stats = claims
    for peer_key, peer_stats in {
        "cause": cause_stats,
        "line": compute_peer_stats("line"),
    }.items():
        joined = lookup(
            claims_with_stats, checkpoint(peer_stats), [peer_key], hot="sample"
        )
        claims_with_stats = joined.select(
            *claims_with_stats.columns, f"{peer_key}_norms"
        )
    return (
        claims_with_stats.withColumn("norms", coalesce("cause_norms", "line_norms"))
        .withColumns({name: clipped_z_score(name) for name in SIGNAL_COLUMNS})
        .select(
            *signals.columns,
            col("norms.peer_count"),
            sqrt(sum(col(name) ** 2 for name in SIGNAL_COLUMNS)).alias("outlier_score"),
            when(top_signal["z"] > 0, top_signal["name"]).alias("main_reason"),
        )
    )


def _log_scale(value: Column) -> Column:
    return log1p(when(value < 0, 0).otherwise(value))
