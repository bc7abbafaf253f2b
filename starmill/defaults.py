"""Fixed business dates for the predefined queries, so that results do not depend on the system clock."""

from datetime import date, datetime

TODAY = date(2026, 1, 1)
LOAD_TIME = datetime(2026, 1, 1)
