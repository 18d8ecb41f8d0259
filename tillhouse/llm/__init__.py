"""Operators that turn raw text into training data for language models. The rest of Tillhouse doesn't depend on them.

Unless documented otherwise, an operator that returns its input rows preserves their existing columns, overwriting
any that have the same name as an output column.
"""
