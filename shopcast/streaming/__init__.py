"""Incremental jobs over arriving daily sales."""
