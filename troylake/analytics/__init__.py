"""Price analytics: dashboard metrics, daily indicators, intraday statistics and estimates."""
