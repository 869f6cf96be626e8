"""Model training, comparison, explanation and scoring."""
