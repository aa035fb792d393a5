from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from feedlens.periods import ALL_TIME, Period, floor_to_slot


def test_of_days_includes_start_and_end_dates():
    period = Period.of_days(date(2024, 2, 28), date(2024, 3, 1))
    assert period.days() == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    assert period.end == datetime(2024, 3, 2, tzinfo=UTC)


def test_days_before_excludes_run_date():
    assert Period.days_before(date(2022, 7, 1), 1).days() == [date(2022, 6, 30)]
    assert str(Period.days_before(date(2022, 7, 3), 8)) == "2022-06-25..2022-07-02"


@pytest.mark.parametrize("minute, closed_until", [(0, 0), (14, 0), (15, 15), (59, 45)])
def test_closed_slots_exclude_incomplete_slot(minute, closed_until):
    period = Period.closed_slots_since_yesterday(datetime(2022, 7, 3, 0, minute))
    assert period == Period(datetime(2022, 7, 2), datetime(2022, 7, 3, 0, closed_until))


def test_floor_to_slot_converts_to_utc():
    timestamp = datetime(2022, 7, 3, 1, 20, tzinfo=timezone(timedelta(hours=3)))
    assert floor_to_slot(timestamp) == datetime(2022, 7, 2, 22, 15, tzinfo=UTC)


def test_invalid_periods_raise_value_error():
    with pytest.raises(ValueError, match="start before it ends"):
        Period.of_days(date(2022, 7, 3), date(2022, 7, 2))
    with pytest.raises(ValueError, match="open period"):
        ALL_TIME.days()
