"""Small NumPy helpers that run inside tasks, on one batch of records or one tile of a scan."""
