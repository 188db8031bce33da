"""Business rules that span rows or tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from lossbook.functions.columns import is_true
from lossbook.functions.money import CENT, to_money, sum_money
from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import find_hot_keys_if_large, lookup

# A trailing loss ratio outside this range indicates a join or unit error rather than real losses.
PLAUSIBLE_LOSS_RATIO_RANGE = (0, 3)


def earned_beyond_written(premium: DataFrame, tolerance: Decimal = CENT) -> DataFrame:
    """Return policy months where cumulative earned premium exceeds cumulative written premium."""
    written = col("cumulative_written_premium")
    earned = col("cumulative_earned_premium")
    violations_df = premium.filter(earned > written + lit(tolerance))
    return violations_df.select("policy_id", "calendar_month", written, earned)


def loss_ratio_verdicts(mart: DataFrame, min_credible_premium: int) -> DataFrame:
    """Label each trailing loss ratio PASS or FAIL, or NOT_CREDIBLE if earned premium is too low."""
    status = (
        when(col("rolling_12m_earned_premium") < min_credible_premium, "NOT_CREDIBLE")
        .when(
            ~col("rolling_12m_loss_ratio").between(*PLAUSIBLE_LOSS_RATIO_RANGE), "FAIL"
        )
        .otherwise("PASS")
    )
    return mart.select(
        "product_line_code",
        "calendar_month",
        "rolling_12m_earned_premium",
        "rolling_12m_incurred_loss",
        "rolling_12m_loss_ratio",
        status.alias("verdict"),
    )


def unresolved_claims(
    claims: DataFrame, dim_policy: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Return claims that lack a policy version or customer, or reference another policy's version.

    ``claims`` is sampled for hot keys, so it should be materialized.
    """
    policy_versions_df = dim_policy.groupBy("policy_version_sk").agg(
        struct(
            F.min("policy_id").alias("first"), F.max("policy_id").alias("last")
        ).alias("owner")
    )
    customers_df = dim_customer.select(
        "customer_sk", lit(True).alias("is_customer")
    ).distinct()
    enriched_df = claims
    for dim_df, join_key in (
        (policy_versions_df, "policy_version_sk"),
        (customers_df, "customer_sk"),
    ):
        joined_df = lookup(
            enriched_df,
            dim_df,
            [join_key],
            hot=find_hot_keys_if_large(claims, [join_key]),
        )
        enriched_df = joined_df.select(
            *enriched_df.columns, *dim_df.drop(join_key).columns
        )
    policy_id = col("policy_id")
    flagged_df = enriched_df.select(
        "claim_id",
        "policy_id",
        "policy_version_sk",
        isnull("owner").alias("missing_version"),
        isnull("is_customer").alias("missing_customer"),
        is_true(
            (col("owner.first") != policy_id) | (col("owner.last") != policy_id)
        ).alias("wrong_policy"),
    )
    return flagged_df.filter("missing_version or missing_customer or wrong_policy")


def history_faults(dim_policy: DataFrame) -> DataFrame:
    """Find gaps or overlaps between versions, and policies without exactly one current version."""
    version_window = Window.partitionBy("policy_id").orderBy("version_number")
    is_last_version = lead("version_number").over(version_window).isNull()
    flagged_df = dim_policy.select(
        "policy_id",
        "version_number",
        (col("effective_from") != lag("effective_to").over(version_window)).alias(
            "is_broken"
        ),
        (is_last_version & (count_if("is_current").over(version_window) != 1)).alias(
            "is_miscounted"
        ),
    )
    issues = array(
        when(col("is_broken"), "gap_or_overlap"),
        when(col("is_miscounted"), "current_version_count"),
    )
    version_number = when(col("issue") == "gap_or_overlap", col("version_number"))
    return (
        flagged_df.withColumn("issue", explode(issues))
        .filter(isnotnull("issue"))
        .select("policy_id", version_number.alias("version_number"), "issue")
    )


def written_reconciliation(
    premium: DataFrame,
    installments: DataFrame,
    policies: DataFrame,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Return one row reconciling written premium in the fact table with the staged installments."""
    billed_df = installments.groupBy("policy_id").agg(
        F.sum("written_premium").alias("billed")
    )
    known_policies_df = policies.select("policy_id", lit(True).alias("is_known"))
    combined_df = union_by_name(
        [
            premium.select("written_premium"),
            billed_df.join(known_policies_df, "policy_id", "left"),
        ]
    )
    totals_df = combined_df.select(
        sum_money("written_premium").alias("fact_total"),
        sum_money(when(col("is_known"), col("billed"))).alias("source_total"),
        sum_money(when(isnull("is_known"), col("billed"))).alias("excluded_total"),
    )
    difference = to_money(col("fact_total") - col("source_total"))
    status = when(F.abs(difference) > lit(tolerance), "FAIL").otherwise("PASS")
    return totals_df.withColumns({"difference": difference, "verdict": status})
