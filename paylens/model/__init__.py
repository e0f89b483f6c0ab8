"""Training, persistence and scoring for the payment dispute prediction model."""
