"""Imputation and forecasting models for the catalogue."""
