"""Feature engineering, training, scoring and evaluation for MLlib customer models."""
