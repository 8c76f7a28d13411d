import math
from datetime import date

import pytest

from shelfcast.errors import InvalidParameterError
from shelfcast.models.fitting import ForestSettings
from shelfcast.parameters import ForecastRequest
from shelfcast.periods import ALL_TIME, Period


def test_defaults_and_bounds_are_accepted():
    assert ForecastRequest() == ForecastRequest(10, 5, 0.0)
    assert ForecastRequest(1, 1, 0) != ForecastRequest(30, 50, 1)


@pytest.mark.parametrize(
    "setting", [{"trees": 0}, {"max_depth": 31}, {"max_training_rows": 9}]
)
def test_invalid_forest_settings_are_rejected(setting):
    with pytest.raises(InvalidParameterError):
        ForestSettings(**setting)


def test_period_intersection_and_day_count():
    assert Period.year(2024).days == 366
    assert (Period.year(2024) & Period.before_year(2024)).days == 0
    assert Period.from_year(2024) & Period.before_year(2025) == Period.year(2024)
    assert (Period.empty() & ALL_TIME).tail(31).days == 0
    assert Period.year(2024).tail(31) == Period.after(date(2024, 11, 30), 31)
