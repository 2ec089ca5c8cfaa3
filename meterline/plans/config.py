"""Parameters of the standard reports.

The pipeline publishes the three calendar years 2023 to 2025; validation
reports are dated to an as-of day; incremental runs compare delivery times to
the last run. Report functions take these as keyword arguments and default to
the values below.
"""

from __future__ import annotations

import datetime as dt

# First and last published period (year, month).
PUBLISHED_FIRST: tuple[int, int] = (2023, 1)
PUBLISHED_LAST: tuple[int, int] = (2025, 12)

# As-of day of the mid-year validation review; pickups dated later count as
# future dates.
REVIEW_AS_OF = dt.date(2025, 6, 30)

# As-of day far enough ahead that no delivered pickup is in the future.
PUBLISH_AS_OF = dt.date(2026, 12, 31)

# Time of the last completed run, for selecting changed periods (UTC).
LAST_RUN = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)

# Periods whose landing files were republished.
REDELIVERED_PERIODS: tuple[tuple[int, int], ...] = ((2024, 3), (2025, 7))

# Last period whose trips the duration model learns from.
TRAINED_UNTIL: tuple[int, int] = (2025, 6)
