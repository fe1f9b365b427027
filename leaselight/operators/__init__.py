"""Billing steps implemented as DataFrame transforms. None of them reads or writes a table.

Amounts are in integer cents (``*_cents``). Most transforms add columns and preserve their input
columns; Spark prunes any that the final query does not use.
"""
