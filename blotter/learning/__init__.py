"""Training, persistence, inference and tuning for classifiers that predict a category from text."""
