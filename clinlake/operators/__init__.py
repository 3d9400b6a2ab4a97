"""Relational building blocks that Spark has no single operator for.

Each is a composition of DataFrame operations designed so that no group, however
large, has to pass through one task whole.
"""
