"""Readers for landed files and tables, and the table writers the jobs publish with."""
