"""Row-level validation of the event logs against the values the app is known to write."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from feedlens.periods import Period, midnight
from feedlens.sources.schemas import ACQUISITION_SOURCES, ACTIONS, OPERATING_SYSTEMS

OK = "ok"

# Devices whose clock was never set report 1970-01-01 (the Unix epoch).
VALID_TIME_RANGE = Period(start=midnight(date(1970, 1, 2)))


def _is_invalid_time() -> Column:
    return ~VALID_TIME_RANGE.contains("time") | (col("time") > col("ingested_at"))


def _is_outside_domain(column: str, domain: Sequence[str]) -> Column:
    return col(column).isNull() | ~col(column).isin(*domain)


def _validation_status(extra_checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check a row fails, or ``OK`` if it passes them all."""
    checks = {
        "bad_time": _is_invalid_time(),
        **extra_checks,
        "bad_os": _is_outside_domain("os", OPERATING_SYSTEMS),
        "bad_source": _is_outside_domain("source", ACQUISITION_SOURCES),
    }
    return coalesce(*(when(failed, name) for name, failed in checks.items()), lit(OK))


def feed_validation_status() -> Column:
    return _validation_status(
        {
            "bad_action": _is_outside_domain("action", ACTIONS),
            "no_post": col("post_id").isNull(),
            "no_group": col("exp_group").isNull(),
        }
    )


def message_validation_status() -> Column:
    return _validation_status({"no_receiver": col("receiver_id").isNull()})
