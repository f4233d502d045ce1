"""Tests for settings validation and derived date ranges."""

from datetime import date

import pytest

from buycast import DayRange, Settings
from tests.shops import december


def test_default_date_ranges():
    settings = Settings()
    assert settings.last_day == december(18)
    assert settings.label_days == DayRange(december(1), december(17))
    assert settings.feature_days == DayRange(december(1), december(18))
    assert settings.training_days == DayRange(december(1), december(14))
    assert settings.holdout_days == DayRange(december(15), december(17))


def test_date_ranges_shift_with_last_observed_day():
    settings = Settings.observed_through(date(2025, 1, 1))
    assert settings.prediction_day == date(2025, 1, 2)
    assert settings.label_days == DayRange(december(15), december(31))


def test_day_range_crosses_month_boundary():
    days = DayRange.ending(december(1), 2).widened(after=1)
    assert list(days) == [date(2024, 11, 30), december(1), december(2)]


def test_rejects_invalid_values():
    with pytest.raises(ValueError, match="lies after"):
        DayRange(december(2), december(1))
    with pytest.raises(ValueError, match="cutoff"):
        Settings(cutoff=0)
