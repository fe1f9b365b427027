"""Output tables that let interrupted jobs restart safely.

Writes only add files, and each table assumes a single writer at a time.
"""
