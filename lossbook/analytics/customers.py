"""Customer analytics: profitability, renewals and identity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from lossbook.functions.dates import month_start
from lossbook.functions.money import to_money, ratio, sum_money
from lossbook.operators.graphs import compute_chain_positions, connected_components
from lossbook.operators.grids import union_by_name, zero_fill_grid
from lossbook.operators.joins import lookup
from lossbook.operators.sequences import row_number, running_total, scan
from lossbook.operators.skew import find_hot_keys_from_counts
from lossbook.storage import checkpoint


def add_customer_experience(
    customers: DataFrame, pieces: DataFrame, claims: DataFrame
) -> DataFrame:
    """Add each customer's lifetime earned premium, claim count and incurred loss."""
    facts = union_by_name(
        [
            pieces.select("customer_id", "earned_premium"),
            claims.select("customer_id", "incurred_loss", "reported_date"),
        ]
    )
    totals = facts.groupBy("customer_id").agg(
        sum_money("earned_premium").alias("earned_premium"),
        count("reported_date").alias("claim_count"),
        sum_money("incurred_loss").alias("incurred_loss"),
    )
    return zero_fill_grid(customers, totals, ["customer_id"])


def customer_profitability(experience: DataFrame) -> DataFrame:
    """Rank all customers by margin (earned premium minus incurred loss). Ties share a rank.

    Ranks come from a range-partitioned running count over the distinct margins. This avoids both
    a single-partition window over all customers and skew from a common margin such as 0.
    """
    customers = checkpoint(
        experience.select(
            "customer_id",
            "customer_type",
            "policy_count",
            "earned_premium",
            "claim_count",
            "incurred_loss",
            to_money(col("earned_premium") - col("incurred_loss")).alias("margin"),
            ratio("incurred_loss", "earned_premium").alias("loss_ratio"),
        )
    )
    margin_counts = checkpoint(customers.groupBy("margin").count())
    ranks = scan(
        margin_counts, [], [-col("margin")], {"through": running_total("count")}
    ).select("margin", (col("through") - col("count") + 1).alias("margin_rank"))
    hot_margins = find_hot_keys_from_counts(margin_counts, ["margin"], "count")
    return lookup(customers, ranks, ["margin"], hot=hot_margins).select(
        *customers.columns, "margin_rank"
    )


def link_renewals(policy_cover: DataFrame) -> DataFrame:
    """Return one row per renewable policy, with ``expiring`` and ``renewal`` structs.

    No foreign key links a renewal to its predecessor. A renewal is inferred as a policy of the
    same customer and line that takes effect on the day a non-cancelled policy expires. If several
    share a day, both sides are ordered by id and matched by row number to avoid a many-to-many join.
    """
    eligible_policies = policy_cover.dropna(
        subset=["customer_id", "product_line_code"]
    ).filter("effective_date < expiration_date")
    renewal_date = when(isnull("cancellation_date"), col("expiration_date"))
    boundary_dates = posexplode(array_compact(array("effective_date", renewal_date)))
    match_keys = ["customer_id", "product_line_code", "day"]
    term_boundaries = eligible_policies.select(
        "customer_id",
        "product_line_code",
        "policy_id",
        "bound_annual_premium",
        boundary_dates.alias("is_expiry", "day"),
    )
    numbered = scan(
        term_boundaries,
        [*match_keys, "is_expiry"],
        ["policy_id"],
        {"place": row_number()},
    )

    def select_policy(is_expiry: int) -> Column:
        details = struct("policy_id", "bound_annual_premium")
        return F.max(when(col("is_expiry") == is_expiry, details))

    return (
        numbered.groupBy(*match_keys, "place")
        .agg(select_policy(1).alias("expiring"), select_policy(0).alias("renewal"))
        .filter(isnotnull("expiring"))
        .select(
            "product_line_code",
            col("day").alias("expiration_date"),
            "expiring",
            "renewal",
        )
    )


def build_renewal_chains(policies: DataFrame, links: DataFrame) -> DataFrame:
    """Return each policy's position in its renewal chain. Unlinked policies have chain length 1."""
    renewals = links.filter(isnotnull("renewal")).select(
        col("renewal.policy_id").alias("node"),
        col("expiring.policy_id").alias("previous"),
    )
    positions = compute_chain_positions(renewals)
    chain_lengths = positions.groupBy("root").agg((F.max("depth") + 1).alias("terms"))
    first_terms = policies.select(
        col("policy_id").alias("root"),
        col("effective_date").alias("first_effective_date"),
    )
    return (
        policies.select(col("policy_id").alias("node"))
        .join(positions, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .join(first_terms, "root")
        .join(chain_lengths, "root", "left")
        .select(
            col("node").alias("policy_id"),
            col("previous").alias("previous_policy_id"),
            col("root").alias("first_policy_id"),
            "first_effective_date",
            (zeroifnull("depth") + 1).alias("term_number"),
            coalesce("terms", lit(1)).alias("chain_terms"),
        )
    )


def renewal_retention(links: DataFrame, as_of: date) -> DataFrame:
    """Compute the retention rate and renewal premium change by line and expiration month."""
    prior = col("expiring.bound_annual_premium")
    renewed = col("renewal.bound_annual_premium")
    prior_premium = sum_money(when(renewed.isNotNull(), prior))
    renewal_premium = sum_money(when(prior.isNotNull(), renewed))
    return (
        links.filter(col("expiration_date") <= lit(as_of))
        .groupBy(
            "product_line_code",
            month_start("expiration_date").alias("expiration_month"),
        )
        .agg(
            count("*").alias("expiring_count"),
            count("renewal").alias("renewed_count"),
            ratio(count("renewal"), count("*")).alias("retention"),
            prior_premium.alias("prior_premium"),
            renewal_premium.alias("renewal_premium"),
            ratio(renewal_premium - prior_premium, prior_premium).alias("rate_change"),
        )
    )


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer ids that belong to the same person, using connected components.

    Two ids match if they share a non-placeholder email, or a name and birth date. Each id is
    linked only to the smallest id with the same match key, so a shared email adds one edge per
    member rather than one per pair. Hot match keys and very large clusters are spread across
    tasks to avoid skew.
    """
    email = col("email")
    name_and_dob = [
        lower("first_name"),
        lower("last_name"),
        col("date_of_birth").cast("string"),
    ]
    match_keys = array(
        when((email != "") & ~email.endswith(".invalid"), array(email)),
        when(
            forall(array(*name_and_dob), lambda part: part != ""), array(*name_and_dob)
        ),
    )
    customer_keys = checkpoint(
        customers.select("customer_id", array_compact(match_keys).alias("traits"))
    )
    exploded_keys = customer_keys.select(
        "customer_id", explode("traits").alias("trait")
    )
    shared_keys = checkpoint(
        exploded_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    matches = lookup(
        exploded_keys,
        shared_keys,
        ["trait"],
        "inner",
        find_hot_keys_from_counts(shared_keys, ["trait"], "holders"),
    )
    edges = matches.select("customer_id", "first_holder")
    members = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = checkpoint(
        members.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    )
    hot_clusters = find_hot_keys_from_counts(
        cluster_sizes, ["cluster_id"], "cluster_size"
    )
    roots = cluster_sizes.withColumn("customer_id", col("cluster_id"))
    assignments = union_by_name(
        [lookup(members, cluster_sizes, ["cluster_id"], hot=hot_clusters), roots]
    )
    return customer_keys.join(assignments, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
