"""Training, tuning, persisting and explaining binary classifiers."""
