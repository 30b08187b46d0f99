"""Validated, insert-only loads into the warehouse."""
