"""Feature preprocessing, feature tables, training, scoring, explainability and evaluation."""
