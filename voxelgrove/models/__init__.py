"""Training, persistence and inference for tree models."""
