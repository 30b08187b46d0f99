"""Storage layer: warehouse tables and the shared scratch folder."""
