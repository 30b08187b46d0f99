"""End-to-end pipelines that chain collection, loading and publishing."""
