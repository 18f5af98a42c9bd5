"""Models trained on event data. Training runs on the cluster; only coefficients are collected."""
