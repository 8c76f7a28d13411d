"""Forecast request parameters, with their defaults and valid ranges."""

from dataclasses import dataclass
from numbers import Integral, Real

from shelfcast.errors import InvalidParameterError

HOLDOUT_YEAR = 2024
CURRENT_MODEL = "current"


@dataclass(frozen=True)
class Parameter:
    """A numeric parameter with inclusive bounds."""

    name: str
    default: int | float
    lowest: int | float
    highest: int | float

    @property
    def is_whole(self) -> bool:
        return isinstance(self.default, int)

    def check(self, value: int | float) -> None:
        """Raise ``InvalidParameterError`` if ``value`` has the wrong type or is out of range."""
        expected_type, type_label = (
            (Integral, "a whole number") if self.is_whole else (Real, "a number")
        )
        is_valid_type = isinstance(value, expected_type) and not isinstance(value, bool)
        if not (is_valid_type and self.lowest <= value <= self.highest):
            raise InvalidParameterError(
                f"{self.name} must be {type_label} from {self.lowest} to {self.highest}, not {value!r}"
            )


HORIZON_DAYS = Parameter("horizon_days", default=10, lowest=1, highest=30)
TOP_PRODUCTS = Parameter("top_products", default=5, lowest=1, highest=50)
MIN_PROBABILITY = Parameter("min_probability", default=0.0, lowest=0.0, highest=1.0)
FORECAST_PARAMETERS = (HORIZON_DAYS, TOP_PRODUCTS, MIN_PROBABILITY)


@dataclass(frozen=True)
class ForecastRequest:
    """A validated forecast horizon, daily product limit and minimum sale probability."""

    horizon_days: int = HORIZON_DAYS.default
    top_products: int = TOP_PRODUCTS.default
    min_probability: float = MIN_PROBABILITY.default

    def __post_init__(self) -> None:
        for parameter in FORECAST_PARAMETERS:
            parameter.check(getattr(self, parameter.name))


# The response to any valid request is a subset of the response to this one.
MAX_FORECAST_REQUEST = ForecastRequest(
    HORIZON_DAYS.highest, TOP_PRODUCTS.highest, MIN_PROBABILITY.lowest
)
