"""Scoring and forecasting models. Predictions are made on a holdout set of the latest days."""
