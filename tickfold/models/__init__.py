"""Model training, cross-validation and scoring on Spark."""
