"""DataFrame operators for features, survival statistics, models and alerts."""
