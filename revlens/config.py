"""Defaults shared by the jobs.

Operators never read the wall clock: every date-dependent result takes an
explicit run date (``as_of``).  The bundled jobs default to the run date of the
sample tables they were built against; production callers pass their own.
"""

DEFAULT_RUN_DATE = "2024-12-30"

# First day of the daily subscription calendar.
CALENDAR_START = "2023-01-01"

# The five dimensions of the daily subscription fact.
FACT_DIMS = ["hub", "tier", "industry", "company_size", "country"]
