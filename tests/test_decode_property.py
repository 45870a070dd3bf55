"""The tick decoder against a plain-Python decoder on generated payloads:
wrong JSON kinds, quoted numbers, nulls, missing fields and truncation."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barsmith.operators.ticks import parse_ticks
from tests.golden import T0, record

TEXT = ("symbol", "type", "exchange", "serial")  # text fields: a bare number keeps its digits
DOUBLE = ("price", "bid", "ask")
BIGINT = ("size", "volume")

value = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                  st.floats(allow_nan=False, allow_infinity=False, width=32),
                  st.text(alphabet="0123456789x. ", max_size=6))
time_value = st.one_of(st.integers(-10, 2**63 - 1), st.integers(0, 253402300799999999).map(str),
                       st.sampled_from(["x", "1.5", " 12", None]))
payloads = st.fixed_dictionaries({}, optional={**{f: value for f in TEXT + DOUBLE + BIGINT},
                                               "isContinuous": value, "time": time_value})


def expect(obj: dict) -> dict:
    """Field values the decoder must produce for one parsed payload."""
    out = {}
    for f in TEXT:
        v = obj.get(f)
        out[f] = None if v is None else v if isinstance(v, str) else json.dumps(v)
    for f in DOUBLE:
        v = obj.get(f)
        out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    for f in BIGINT:
        v = obj.get(f)
        out[f] = v if isinstance(v, int) and not isinstance(v, bool) else None
    v = obj.get("isContinuous")
    out["isContinuous"] = v if isinstance(v, bool) else None
    t = obj.get("time")
    text = None if t is None else str(t) if not isinstance(t, str) else t
    us = int(text) if text is not None and text.lstrip("-").isdigit() and text.strip() == text else None
    out["time"] = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
                   if us is not None and 0 <= us < 253402300800000000 else None)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(payloads, st.booleans()), min_size=1, max_size=30))
def test_decoder_matches_python(spark, cases):
    rows, want = [], {}
    for i, (obj, truncate) in enumerate(cases):
        text = json.dumps(obj, separators=(",", ":"))
        if truncate and len(text) > 2:
            text = text[: len(text) // 2]
            want[i] = {k: None for k in expect({})}
        else:
            want[i] = expect(obj)
        rows.append(record(text, None, 0, i, T0))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    got = {r.offset: r.asDict() for r in parse_ticks(df).collect()}
    for i, exp in want.items():
        for f, v in exp.items():
            g = got[i][f]
            if isinstance(v, float):
                assert g is not None and abs(g - v) <= 1e-6 * max(1.0, abs(v)), (cases[i], f, g, v)
            else:
                assert g == v, (cases[i], f, g, v)
