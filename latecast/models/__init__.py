"""MLlib delay classifiers: feature vectorization, training, hyperparameter tuning and explainability."""
