"""Exceptions raised when training, loading or applying models."""


class NoTrainingRows(ValueError):
    """Raised when there are no usable training rows."""

    def __init__(self) -> None:
        super().__init__(
            "There are no usable train rows; the series are too short or too sparse."
        )


class TooManyFeatures(ValueError):
    """Raised when the settings specify more features than the solver supports."""


class MissingInputs(ValueError):
    """Raised when the scoring input lacks features that the model was trained on."""


class MissingModel(LookupError):
    """Raised when a model or one of its required artifacts is not found."""
