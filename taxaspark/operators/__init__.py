"""Table operators: each function takes and returns DataFrames.

Operators are independent of storage paths. Some run eagerly to materialize an intermediate table (see ``workspace``).
"""
