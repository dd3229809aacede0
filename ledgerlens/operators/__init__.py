"""Relational building blocks: exact ranking, concentration, segments, checks."""
