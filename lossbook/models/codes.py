"""Accepted values for business codes, as normalized by staging."""

PRODUCT_LINE_CODES = ("PAUTO", "HOME", "RENT", "CPROP", "GLIAB")
LINES_OF_BUSINESS = ("Personal", "Commercial")
CUSTOMER_TYPES = ("INDIVIDUAL", "BUSINESS")
SALES_CHANNELS = ("AGENT", "DIRECT", "BROKER")
CHANGE_TYPES = ("ENDORSEMENT", "CANCELLATION")
POLICY_STATUSES = ("ACTIVE", "CANCELLED", "EXPIRED")
CLAIM_STATUSES = ("OPEN", "CLOSED")
PAYMENT_TYPES = ("INDEMNITY", "EXPENSE", "RECOVERY")
