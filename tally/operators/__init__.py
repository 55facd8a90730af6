"""Relational building blocks composed by the plans."""
