"""Models trained on price data: forecasts, market regimes, volatility and anomaly scores."""
