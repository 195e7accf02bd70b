"""Class balancing, folds, training, hyperparameter search and validation for fraud classifiers."""
