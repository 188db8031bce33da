"""Actuarial, finance and claims analyses built on top of the models."""
