"""Exceptions raised during model training."""


class TrainingError(ValueError):
    """The training rows cannot support the model, or its fit did not converge."""
