"""DataFrame operators: current versions, pools, splits, validation, scoring and review."""
