"""Exceptions raised by shelfcast jobs."""


class ShelfcastError(Exception):
    """Base class for all shelfcast exceptions."""


class InvalidParameterError(ShelfcastError, ValueError):
    """A parameter or setting is missing or out of range."""


class InsufficientDataError(ShelfcastError, ValueError):
    """There is not enough sales or catalog data to run the job."""


class ModelUnavailableError(ShelfcastError, LookupError):
    """The scoring model is missing or has not been trained yet."""


class DatabaseUnavailableError(ShelfcastError, ConnectionError):
    """The source database cannot be reached or read."""


class WeakModelError(ShelfcastError, RuntimeError):
    """A newly trained model's ranking quality is too low for deployment."""
