"""Default reporting window for jobs. Both bounds are UTC and inclusive.

The CLI does not use ``END``: without ``--end``, a report runs up to the current time.
"""

import logging

from ledgerloom.functions.periods import Instant


class _DefaultValue(str):
    """Sentinel string that distinguishes a default from the same value passed explicitly."""


DEFAULT_START = "2023-12-18 00:00:00"
END = _DefaultValue("2024-02-04 23:59:59")
# Reports with opening balances start at the beginning of the financial year.
YEAR_START = "2024-01-01 00:00:00"
# Train/test cutoff: forecasts are trained on the days before this date and evaluated on the rest.
FORECAST_START = "2024-01-22"


def resolve_report_end(end: Instant | None) -> Instant | None:
    """Return ``end``, warning if it is the default, which would otherwise silently exclude all later rows."""
    if end is END:
        logging.getLogger(__name__).warning(
            "no end was given, so the report stops at %s; end=None means now", END
        )
    return end
