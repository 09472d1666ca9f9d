"""Named reporting periods and their previous periods.

A period is a pair of instants (start, end).  Bounds are inclusive unless a
preset says otherwise; `end_exclusive` marks the previous periods of the
rolling presets, which stop just before the current start.  Nothing here reads
the clock: every preset is relative to an explicit `as_of`.

Days, weeks and months follow a time zone: the session's
`spark.sql.session.timeZone` (UTC in gateflow's sessions), the same zone
Spark's `hour`, `to_date` and `date_trunc` use, so a period's midnight and a
row's day always agree.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc

PRESETS = ("today", "week", "month", "custom", "all", "day", "last_7_days",
           "last_30_days", "since_yesterday")


@dataclass(frozen=True)
class Window:
    start: dt.datetime
    end: dt.datetime
    end_exclusive: bool = False

    def contains(self, ts: Column) -> Column:
        upper = ts < F.lit(self.end) if self.end_exclusive else ts <= F.lit(self.end)
        return (ts >= F.lit(self.start)) & upper

    @property
    def length(self) -> dt.timedelta:
        return self.end - self.start


@dataclass(frozen=True)
class Period:
    current: Window
    previous: Window | None


def as_instant(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text; naive values are UTC."""
    if isinstance(value, dt.datetime):
        out = value
    elif isinstance(value, dt.date):
        out = dt.datetime(value.year, value.month, value.day)
    else:
        text = str(value).strip().replace("Z", "+00:00")
        out = dt.datetime.fromisoformat(text)
    if out.tzinfo is None:
        out = out.replace(tzinfo=UTC)
    return out.astimezone(UTC)


def _midnight(t: dt.datetime) -> dt.datetime:
    """Midnight of the day of `t`, in t's own zone."""
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def _zone(tz: str | None) -> dt.tzinfo:
    if tz is None or tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return UTC
    return ZoneInfo(tz)


def session_zone(spark) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def day_starts(as_of, tz: str | None = None) -> tuple[dt.datetime, dt.datetime]:
    """(start of yesterday, start of today) of as_of's day in `tz`, as UTC instants."""
    local = as_instant(as_of).astimezone(_zone(tz))
    today = _midnight(local)
    return (today - dt.timedelta(days=1)).astimezone(UTC), today.astimezone(UTC)


def shift_months(t: dt.datetime, months: int) -> dt.datetime:
    """Move by calendar months, clamping to the last day of the target month."""
    m = t.month - 1 + months
    year, month = t.year + m // 12, m % 12 + 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def resolve_period(period: str, as_of=None, start=None, end=None,
                   first_event=None, last_event=None, week_start: int = 0,
                   tz: str | None = None) -> Period:
    """Turn a preset name into current and previous windows (UTC instants).

    week_start is the weekday a week begins on, Monday = 0.  `all` needs the
    first and last event instants, `custom` takes start and end (default: the
    30 days before as_of).  Midnights, weeks and months are those of `tz`
    (default UTC).
    """
    if period not in PRESETS:
        raise ValueError(f"unknown period {period!r}; expected one of {PRESETS}")
    zone = _zone(tz)
    now = as_instant(as_of).astimezone(zone) if as_of is not None else None
    day = dt.timedelta(days=1)
    return _in_utc(_resolve(period, now, start, end, first_event, last_event, week_start, day))


def _in_utc(p: Period) -> Period:
    def w(x: Window | None) -> Window | None:
        if x is None:
            return None
        return Window(x.start.astimezone(UTC), x.end.astimezone(UTC), x.end_exclusive)
    return Period(w(p.current), w(p.previous))


def _resolve(period, now, start, end, first_event, last_event, week_start, day) -> Period:

    def need_now():
        if now is None:
            raise ValueError(f"period {period!r} needs as_of")
        return now

    if period == "today":
        n = need_now()
        cur = Window(_midnight(n), n)
        return Period(cur, Window(cur.start - cur.length, cur.start))
    if period == "week":
        n = need_now()
        offset = (n.weekday() - week_start) % 7
        s = _midnight(n) - dt.timedelta(days=offset)
        return Period(Window(s, n), Window(s - 7 * day, n - 7 * day))
    if period == "month":
        n = need_now()
        s = _midnight(n).replace(day=1)
        return Period(Window(s, n), Window(shift_months(s, -1), shift_months(n, -1)))
    if period in ("custom", "all"):
        if period == "all":
            if first_event is None or last_event is None:
                return Period(Window(dt.datetime.max.replace(tzinfo=UTC),
                                     dt.datetime.min.replace(tzinfo=UTC)), None)
            s, e = as_instant(first_event), as_instant(last_event)
        else:
            e = as_instant(end) if end is not None else need_now()
            s = as_instant(start) if start is not None else e - 30 * day
        if s > e:
            raise ValueError("start is after end")
        cur = Window(s, e)
        return Period(cur, Window(s - cur.length, s))
    if period in ("day", "last_7_days", "last_30_days"):
        n = need_now()
        days = {"day": 1, "last_7_days": 7, "last_30_days": 30}[period]
        s = _midnight(n) if period == "day" else n - days * day
        return Period(Window(s, n), Window(s - days * day, s, end_exclusive=True))
    # since_yesterday
    n = need_now()
    return Period(Window(_midnight(n) - day, n), None)


def event_bounds(ev: DataFrame) -> tuple:
    """First and last event instants: one tiny aggregate, used by `all`."""
    row = ev.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    return tuple(None if t is None else epoch + dt.timedelta(microseconds=t) for t in row)


def period_for(ev: DataFrame, period: str, as_of=None, start=None, end=None,
               week_start: int = 0) -> Period:
    first = last = None
    if period == "all":
        first, last = event_bounds(ev)
    return resolve_period(period, as_of, start, end, first, last, week_start,
                          tz=session_zone(ev.sparkSession))


def filter_period(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                  with_previous: bool = False, week_start: int = 0) -> DataFrame:
    """Rows of the current period, and of the previous one when asked, flagged.

    The bounds are literals, so the filter reaches the Parquet scan (and the
    event_date partitions) as a plain range.  A row at the shared boundary of
    a `custom` period belongs to both periods and carries both flags.
    """
    from gateflow.sources.events import within_days
    p = period_for(ev, period, as_of, start, end, week_start)
    ts = F.col("timestamp")
    cur = p.current.contains(ts)
    prev = p.previous.contains(ts) if (with_previous and p.previous is not None) else F.lit(False)
    lo, hi = p.current.start, p.current.end
    if with_previous and p.previous is not None:
        lo, hi = min(lo, p.previous.start), max(hi, p.previous.end)
    return (within_days(ev, lo, hi).where(cur | prev)
              .withColumn("is_current", F.coalesce(cur, F.lit(False)))
              .withColumn("is_previous", F.coalesce(prev, F.lit(False))))


def current_period(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                   week_start: int = 0) -> DataFrame:
    """Only the rows of the current period, no flags."""
    from gateflow.sources.events import within_days
    p = period_for(ev, period, as_of, start, end, week_start)
    if p.current.start > p.current.end:
        return ev.where(F.lit(False))
    return within_days(ev, p.current.start, p.current.end).where(p.current.contains(F.col("timestamp")))
