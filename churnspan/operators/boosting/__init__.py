"""Gradient-boosted trees on the Breslow Cox partial likelihood: training, tuning and scoring."""
