"""Training, persistence and inference for the loan classifier."""
