"""Training, persistence and inference for price change models."""
