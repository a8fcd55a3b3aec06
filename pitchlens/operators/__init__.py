"""Relational building blocks over player, season and request tables."""
