"""Data quality checks, business rules, feed monitoring and reconciliations."""
