"""Training, tuning, evaluation and persistence for additive-effects models and their extensions."""
