"""Default reporting dates for the convenience queries. Jobs have no default dates and never read the system clock."""

from datetime import date

from riskloom.functions.dates import utc_midnight
from riskloom.plans.period import Period

AS_OF = date(2024, 2, 12)
RUN_TIME = utc_midnight(AS_OF)
REPORTING_PERIOD = Period(date(2024, 1, 1), AS_OF)

# Models and baselines are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2024, 1, 29)

# Data before this date is the baseline for measuring score drift.
DRIFT_CUTOFF = date(2024, 1, 15)
