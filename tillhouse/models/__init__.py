"""Models trained on warehouse data. Training uses aggregations, so it scales like any reporting query."""
