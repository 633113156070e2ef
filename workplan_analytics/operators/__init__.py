"""Reusable row sets and relational building blocks of the indicators."""
