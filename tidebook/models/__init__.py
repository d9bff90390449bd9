"""Statistical time series models."""
