"""A hotel revenue and market-price warehouse built on Spark."""

__version__ = "0.1.0"
