"""Sales forecasts and profit classifiers, with their features and metrics."""
