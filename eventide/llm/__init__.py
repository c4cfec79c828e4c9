"""Operators for preparing text and vector corpora for model training.

Each operator takes and returns DataFrames and names its id and text columns as
parameters; ``jobs`` applies them to the stored tables.
"""
