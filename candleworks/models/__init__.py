"""Models trained on stored historical data. Feature engineering and training run on the cluster."""
