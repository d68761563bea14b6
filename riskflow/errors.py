"""Exception types for expected job failures."""


class RiskflowError(Exception):
    """Base class for the library's input and configuration errors."""


class MissingInputError(RiskflowError):
    """A required table, file or model is missing or empty."""


class MissingColumnsError(RiskflowError):
    """A table is missing required columns."""


class NotTrainableError(RiskflowError):
    """The labels are insufficient for a stratified split or a binary classifier."""


class VersionNotServableError(RiskflowError):
    """A model version is not eligible for serving."""


class ModelTooLargeError(RiskflowError):
    """Stored models are too large to broadcast safely to the executors."""


class RegistrationError(RiskflowError):
    """No best model can be selected because an experiment is missing a run for a model family."""
