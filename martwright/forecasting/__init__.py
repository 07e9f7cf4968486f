"""Per-series forecasting, prediction intervals and model evaluation."""
