"""Forecasting, risk scoring and clustering models trained on warehouse data."""
