"""Factories for valid, synthetic raw records. Each test overrides only the fields it needs."""

HOME = {
    "product_line_code": "HOME",
    "product_line_name": "House",
    "line_of_business": "Personal",
    "target_loss_ratio": "0.580",
    "is_active": True,
}
CUSTOMER = {"customer_id": "C1", "customer_type": "INDIVIDUAL", "state_code": "VT"}


def policy(policy_id="P1", **overrides) -> dict:
    return {
        "policy_id": policy_id,
        "customer_id": "C1",
        "product_line_code": "HOME",
        "effective_date": "2025-01-01",
        "expiration_date": "2026-01-01",
        "annual_premium_cents": 120_000,
        "coverage_limit_cents": 10_000_000,
        "deductible_cents": 50_000,
        "sales_channel": "AGENT",
    } | overrides


def make_endorsement(change_id, day, **overrides) -> dict:
    return {
        "change_id": change_id,
        "policy_id": "P1",
        "change_effective_date": day,
        "change_type": "ENDORSEMENT",
    } | overrides


def make_cancellation(change_id, day, **overrides) -> dict:
    return make_endorsement(change_id, day, change_type="CANCELLATION", **overrides)


def make_installment(premium_id, start_date, end_date, **overrides) -> dict:
    return {
        "premium_id": premium_id,
        "policy_id": "P1",
        "coverage_start_date": start_date,
        "coverage_end_date": end_date,
        "written_premium_cents": 31_000,
    } | overrides


def claim(claim_id, **overrides) -> dict:
    return {
        "claim_id": claim_id,
        "policy_id": "P1",
        "loss_date": "2025-03-05",
        "reported_date": "2025-03-25",
        "claim_status": "OPEN",
        "case_reserve_cents": 0,
    } | overrides


def payment(payment_id, **overrides) -> dict:
    return {
        "payment_id": payment_id,
        "claim_id": "L1",
        "payment_date": "2025-04-01",
        "payment_type": "INDEMNITY",
        "amount_cents": 1_000,
    } | overrides
