"""Models trained on stored observations: forecasting, climate clustering and condition classification."""
