"""Default job parameters, based on the example ranking experiment of June 2022."""

from datetime import UTC, date, datetime

from feedlens.periods import Period

RUN_DATE = date(2022, 7, 3)
RUN_TIME = datetime(2022, 7, 3, 18, 7, tzinfo=UTC)

AA_WEEK = Period.of_days(date(2022, 6, 6), date(2022, 6, 12))
AA_GROUPS = (2, 3)
AB_WEEK = Period.of_days(date(2022, 6, 13), date(2022, 6, 19))
AB_GROUPS = (1, 2)
# All (control, treatment) pairs compared during the A/B week.
AB_PAIRS = ((0, 3), (1, 2))

TRAINING_DAYS = Period.of_days(date(2022, 6, 4), date(2022, 6, 26))

# Start date of each incoming batch of log rows.
DELIVERY_DAYS = (date(2022, 7, 1), date(2022, 7, 2), date(2022, 7, 3))

REPORT_CHANNEL = "team_reports"
ALERT_CHANNEL = "team_alerts"
SEED = 42
