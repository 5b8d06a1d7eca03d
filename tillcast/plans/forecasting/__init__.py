"""Training, evaluation and inference jobs for the demand models."""
