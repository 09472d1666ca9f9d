"""Parsing timestamp text of mixed shapes into UTC instants.

Accepted after trimming white space:

* ISO 8601 date and time, `T` or a space between, an optional fraction of up
  to 6 digits, and an optional `Z` or +hh:mm / -hh:mm offset (none means UTC);
* `EEE, dd MMM yyyy HH:mm:ss` followed by `GMT` or `UTC`, English names, any
  weekday word (Spark formats `EEE` but cannot parse it, so it is stripped);
* only digits: epoch milliseconds, from 1970-01-01 through 9999-12-31.

Everything else -- impossible dates, day-first forms, `NaT`, blank, NULL --
gives NULL.  The shape is recognised with a regular expression and each
shape is parsed by a built-in (`try_cast`, `try_to_timestamp`,
`timestamp_millis`), so the whole parser stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
HTTP_SHAPE = r"^[A-Za-z]+, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) (GMT|UTC)$"
DIGITS_SHAPE = r"^[0-9]+$"
MAX_EPOCH_MILLIS = 253402300799999  # 9999-12-31 23:59:59.999 UTC


def epoch_millis_to_time(text: Column) -> Column:
    ms = text.try_cast("bigint")
    ok = (ms >= 0) & (ms <= F.lit(MAX_EPOCH_MILLIS))
    return F.when(ok, F.timestamp_millis(F.when(ok, ms)))


def parse_timestamp_text(text: Column) -> Column:
    """The UTC instant written in `text`, or NULL when it is not an accepted shape."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    http_body = F.regexp_extract(t, HTTP_SHAPE, 1)
    return (F.when(t.rlike(ISO_SHAPE), t.try_cast("timestamp"))
            .when(t.rlike(HTTP_SHAPE),
                  F.try_to_timestamp(http_body, F.lit("dd MMM yyyy HH:mm:ss")))
            .when(t.rlike(DIGITS_SHAPE), epoch_millis_to_time(t)))
