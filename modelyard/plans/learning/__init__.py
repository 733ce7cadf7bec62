"""Model training, logging and scoring with feature lookups."""
