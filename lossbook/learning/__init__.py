"""Predictive models, fitted with Spark MLlib.

Each regression has three functions: one builds the dataset, one fits a table of model terms
(coefficients) on the TRAIN split, and one scores rows using that table. Splits are time-based,
so each model is evaluated on data more recent than its training data.
"""
