"""The dependency graph of the warehouse's feeds and tables."""

from collections.abc import Iterator
from functools import cache
from graphlib import TopologicalSorter

from lossbook.sources.schemas import FEEDS

# Maps each warehouse table to its direct upstream feeds and tables.
TABLE_INPUTS = {
    **{f"stg_{feed}": (feed,) for feed in FEEDS},
    "policy_versions": ("stg_policies", "stg_policy_changes"),
    "policy_state_as_of": ("policy_versions",),
    "policy_snapshot": ("policy_state_as_of",),
    "premium_earned_monthly": ("stg_premiums", "policy_versions"),
    "claim_payment_totals": ("stg_claim_payments",),
    "claims_enriched": ("stg_claims", "stg_policies", "claim_payment_totals"),
    "dim_date": (),
    "dim_customer": ("stg_customers", "stg_policies"),
    "dim_policy": ("policy_snapshot", "stg_product_lines"),
    "fct_premium_earned": ("premium_earned_monthly", "stg_policies"),
    "fct_claims": ("claims_enriched", "dim_policy"),
    "fct_claim_payments": ("stg_claim_payments", "claims_enriched"),
    "loss_ratio_monthly": (
        "fct_premium_earned",
        "fct_claim_payments",
        "fct_claims",
        "stg_product_lines",
        "dim_date",
    ),
    "claims_aging": ("fct_claims", "stg_product_lines"),
}

# Downstream tables rely on these tables' data tests but never read them: their query plans
# compute the same values more directly.
_LEAF_TABLES = {"policy_versions", "premium_earned_monthly", "dim_date"}


@cache
def ancestors(name: str) -> frozenset[str]:
    """Return all direct and transitive upstream feeds and tables of a table."""
    inputs = TABLE_INPUTS.get(name, ())
    return frozenset(inputs).union(*map(ancestors, inputs))


def read_by(name: str) -> frozenset[str]:
    """Return the ancestors whose materialized output a table can read and should wait for."""
    return ancestors(name) - _LEAF_TABLES


def iter_dependency_layers() -> Iterator[tuple[str, ...]]:
    """Yield feeds and tables in topological layers, each depending only on earlier layers."""
    sorter = TopologicalSorter(TABLE_INPUTS)
    sorter.prepare()
    while layer := sorter.get_ready():
        yield layer
        sorter.done(*layer)
