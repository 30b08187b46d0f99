"""Test helpers: synthetic tables, assertions and row-by-row reference implementations of the jobs."""
