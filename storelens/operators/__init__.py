"""Relational building blocks shared by several analyses."""
