"""Property tests on random small tables (invented rows)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from gateflow.operators.paging import newest_first, paginate_distinct
from gateflow.schema import EVENT_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["AA", "BB", "-", None]),            # plate
              st.sampled_from(["car", "pedestrian", None]),       # category
              st.integers(min_value=0, max_value=40),             # minutes / 5 after BASE
              st.sampled_from(["g1_car_in", "g2_car_in", "g1_car_out", "g2_car_out", "g1_cabin"]),
              st.booleans()),                                     # stored twice
    min_size=1, max_size=40)


def _table(rows):
    out = []
    for i, (plate, cat, slot, gate, twice) in enumerate(rows):
        r = (str(i), plate, cat, "white", BASE + dt.timedelta(minutes=5 * slot), gate, "1", "d")
        out.append(r)
        if twice:
            out.append(r)
    return out


def _brute(rows, inclusive, tolerance=None, vehicles_only=True, keep_unplated=False):
    events = {(r[5], r[0]): r for r in rows}.values()
    exits = [r for r in events if r[5].endswith("_out") and r[1] not in (None, "-")]
    result = {}
    for e in events:
        if not e[5].endswith("_in"):
            continue
        if vehicles_only and e[2] in (None, "pedestrian"):
            continue
        plated = e[1] not in (None, "-")
        if not plated and not keep_unplated:
            continue
        cands = [x for x in exits if plated and x[1] == e[1] and (x[4] >= e[4] if inclusive else x[4] > e[4])]
        best = min(cands, key=lambda x: (x[4], x[5], x[0])) if cands else None
        if best is not None and tolerance is not None and best[4] - e[4] > tolerance:
            best = None
        result[(e[5], e[0])] = best[0] if best else None
    return result


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, page_size=st.integers(min_value=1, max_value=7))
def test_pages_cover_each_event_once(spark, rows, page_size):
    table = _table(rows)
    df = spark.createDataFrame(table, EVENT_SCHEMA)
    distinct = {(r[5], r[0]) for r in table}
    seen = []
    page = 1
    while True:
        got = paginate_distinct(df, newest_first(), page, page_size).collect()
        if not got:
            break
        assert got[0].total_records == len(distinct)
        seen.extend((r.gate, r.insertion_id) for r in got)
        page += 1
    assert sorted(seen) == sorted(distinct)
