"""Models fitted on meter histories: baselines, forecasts, peer groups and fault detection."""
