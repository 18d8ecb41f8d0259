"""The warehouse's business logic.

Functions that take DataFrames are lazy transformations. Those that take a `Warehouse` first operate on its tables.
"""
