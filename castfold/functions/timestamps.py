"""Lenient timestamp parsing into ``TIMESTAMP_NTZ``.

Accepted text, after surrounding spaces are ignored::

    YYYY-MM-DD[( |T)HH:MM:SS[Z|(+|-)HH:MM]]

A bare date is midnight. A UTC offset is discarded, never applied, so the wall-clock time is
kept whatever the session time zone. Years 0001-9999 are valid. Impossible days such as
February 30 and every other form give NULL. Callers may list extra ``java.time`` patterns
(for example ``"MM/dd/yyyy"``) that are tried after the ISO form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def timestamp_text_is_valid(col: Column) -> Column:
    """True when the trimmed text has one of the accepted ISO shapes (values not checked)."""
    return F.trim(col).rlike(ISO_TIMESTAMP_PATTERN)


def parse_timestamp_ntz(col: Column | str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse text to ``timestamp_ntz``; anything unparsable becomes NULL (never raises)."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    # The shape check rejects forms the cast would also accept (short times, 5-digit
    # years); the offset, which no cast range limits, is cut off, and the cast rejects impossible values.
    iso = F.when(trimmed.rlike(ISO_TIMESTAMP_PATTERN), F.substring(trimmed, 1, 19).try_cast("timestamp_ntz"))
    parsed = [iso]
    for fmt in extra_formats:
        # try_to_timestamp is the NULL-safe guard; to_timestamp_ntz gives the wall time.
        guard = F.try_to_timestamp(trimmed, F.lit(fmt))
        parsed.append(F.when(guard.isNotNull(), F.to_timestamp_ntz(trimmed, F.lit(fmt))))
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
