"""Row filters over gate events: time, plate prefix, value lists, text search.

All filters are plain Column predicates, so Catalyst pushes the ones it can
(time ranges, equality lists, `startswith`) into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.functions.events import direction, is_plated, is_vehicle
from gateflow.operators.periods import as_instant

SEARCH_COLUMNS = ("license_plate", "category", "color", "gate", "zone", "description")


def time_predicate(start=None, end=None, whole_days: bool = False,
                   column: str = "timestamp") -> Column:
    """Inclusive bounds on an instant column; NULL instants never pass."""
    ts = F.col(column)
    s = as_instant(start) if start is not None else None
    e = as_instant(end) if end is not None else None
    if s is not None and e is not None and s > e:
        raise ValueError("start is after end")
    pred = ts.isNotNull()
    if whole_days:
        day = F.to_date(ts)
        if s is not None:
            pred = pred & (day >= F.lit(s.date()))
        if e is not None:
            pred = pred & (day <= F.lit(e.date()))
        # the same bounds as instants, so the scan can prune on them
        if s is not None:
            pred = pred & (ts >= F.lit(dt.datetime.combine(s.date(), dt.time(), s.tzinfo)))
        if e is not None:
            pred = pred & (ts < F.lit(dt.datetime.combine(e.date() + dt.timedelta(days=1),
                                                          dt.time(), e.tzinfo)))
    else:
        if s is not None:
            pred = pred & (ts >= F.lit(s))
        if e is not None:
            pred = pred & (ts <= F.lit(e))
    return pred


def filter_time(ev: DataFrame, start=None, end=None, whole_days: bool = False) -> DataFrame:
    """Events between two optional instants, both inclusive, or two whole UTC days."""
    from gateflow.sources.events import within_days
    return within_days(ev, start, end).where(time_predicate(start, end, whole_days))


def _as_list(values) -> list:
    if values is None:
        return []
    if isinstance(values, str):
        return [values]
    return list(values)


def prefix_predicate(prefixes: Iterable[str] | str | None, case_sensitive: bool = False,
                     column: str = "license_plate") -> Column | None:
    """Plate starts with any prefix; None when there is nothing to filter.

    Case folding only folds letter case: look-alike letters of other scripts,
    spaces and `-` compare as they are.
    """
    items = [p for p in _as_list(prefixes) if p is not None]
    if not items:
        return None
    col = F.col(column)
    pred = None
    for p in items:
        if case_sensitive:
            term = col.startswith(p)
        else:
            term = F.lower(col).startswith(p.lower())
        pred = term if pred is None else (pred | term)
    return F.coalesce(pred, F.lit(False))


def filter_plate_prefix(ev: DataFrame, prefixes, case_sensitive: bool = False) -> DataFrame:
    """Events whose plate starts with any prefix; an empty list keeps every event."""
    pred = prefix_predicate(prefixes, case_sensitive)
    return ev if pred is None else ev.where(pred)


def values_predicate(categories=None, colors=None, gates=None,
                     gate_columns: Sequence[str] = ("gate",)) -> Column | None:
    """Exact membership per list, OR within a list and AND across lists."""
    pred = None
    for col_names, values in ((("category",), categories), (("color",), colors),
                              (tuple(gate_columns), gates)):
        items = _as_list(values)
        if not items:
            continue
        term = None
        for name in col_names:
            t = F.col(name).isin(items)
            term = t if term is None else (term | t)
        pred = term if pred is None else (pred & term)
    return pred


# Values of a table that are written into the filter itself; a longer table is joined.
INLINE_VALUES = 1000


def filter_values(ev: DataFrame, categories=None, colors=None, gates=None) -> DataFrame:
    """Events whose category, color and gate are in the given lists.

    A list is a Python list or the first column of a DataFrame, of any length.
    A short table becomes a list in the filter, which reaches the file scan; a
    long one is joined, where Spark may filter the scan by its values at run
    time.  NULL never matches.  An empty Python list filters nothing, while
    an empty table matches nothing.
    """
    lists = {"category": categories, "color": colors, "gate": gates}
    for column, values in lists.items():
        if isinstance(values, DataFrame):
            wanted = values.select(F.col(values.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct()
            few = wanted.take(INLINE_VALUES + 1)
            ev = (ev.where(F.col(column).isin([r[0] for r in few])) if len(few) <= INLINE_VALUES
                  else ev.join(wanted, column, "left_semi").select(*ev.columns))
            lists[column] = None
    pred = values_predicate(*lists.values())
    return ev if pred is None else ev.where(pred)


def _like_escape(term: str) -> str:
    return term.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def text_predicate(term: str | None, columns: Sequence[str] = SEARCH_COLUMNS,
                   mode: str = "like") -> Column | None:
    """The term matches inside one of the columns, ignoring case.

    like: `%` is any run and `_` any one character.  literal: the term as
    text.  regex: a Java regular expression found anywhere.  Each column is
    tested on its own, so a match never spans two columns.
    """
    if term is None or term == "":
        return None
    if mode not in ("like", "literal", "regex"):
        raise ValueError(f"unknown search mode {mode!r}")
    pred = None
    for name in columns:
        c = F.col(name)
        if mode == "like":
            t = c.ilike("%" + term.replace("\\", "\\\\") + "%")
        elif mode == "literal":
            t = c.ilike(f"%{_like_escape(term)}%")
        else:
            t = c.rlike(f"(?iu){term}")
        pred = t if pred is None else (pred | t)
    return F.coalesce(pred, F.lit(False))


def search_text(ev: DataFrame, term: str | None, columns: Sequence[str] = SEARCH_COLUMNS,
                mode: str = "like") -> DataFrame:
    """Events where the term occurs in any chosen text column, ignoring case."""
    pred = text_predicate(term, columns, mode)
    return ev if pred is None else ev.where(pred)


def classify_events(ev: DataFrame, vehicles_only: bool = False,
                    plated_only: bool = False) -> DataFrame:
    """Label each event entry or exit from its gate; optionally keep vehicles or plated rows."""
    out = ev.withColumn("direction", direction("gate"))
    if vehicles_only:
        out = out.where(is_vehicle())
    if plated_only:
        out = out.where(is_plated())
    return out


def event_filters(start=None, end=None, prefixes=None, categories=None, colors=None,
                  gates=None, search=None) -> Column:
    """The shared filter set of search and export: all given filters with AND.

    Rows without a timestamp never pass.
    """
    pred = time_predicate(start, end)
    for extra in (prefix_predicate(prefixes), values_predicate(categories, colors, gates),
                  text_predicate(search)):
        if extra is not None:
            pred = pred & extra
    return pred
