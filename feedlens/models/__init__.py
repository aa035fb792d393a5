"""Models fitted to the logs: CTR priors and mixtures, per-user baselines, uplift and forecasts."""
