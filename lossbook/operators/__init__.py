"""Reusable, domain-agnostic DataFrame operators that tolerate key skew."""
