"""Generic DataFrame operators that are independent of the order schema.

All are designed for skewed data, where a single key may account for a third of the rows.
"""
