"""Default reporting period for historical analyses.

The dates are fixed rather than derived from the system clock, so reports are reproducible. The
dashboard uses the current date instead.
"""

from datetime import date, datetime

HISTORY_START = date(2024, 1, 1)
REPORTING_DAY = date(2025, 12, 31)
LAST_HALF_YEAR = datetime(2025, 7, 1)
LAST_MONTH = datetime(2025, 12, 1)
INTAKE_CUTOFF = datetime(2026, 1, 16)
