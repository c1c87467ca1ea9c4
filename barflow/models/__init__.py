"""Training, scoring and evaluating the classifiers that predict whether the next close rises."""
