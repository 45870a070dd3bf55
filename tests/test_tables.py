"""Jobs over the sf0.01 tables compared with DuckDB SQL, exact counts or
brute force."""

import json
import math

import pandas as pd
import pytest

from barsmith.plans import bars, replay

SECOND = 1_000_000


def _bars_sql(width, source="ticks", group=""):
    return bars.VWAP_BARS_SQL.format(width_us=width, source=source, group=group)


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below, at_or_below = (values < v).sum(), (values <= v).sum()
    return v in set(values) and below <= q * n + tol * n and at_or_below >= q * n - tol * n


def test_encoded_bars_parse_back_to_the_bars(spark, sf01):
    enc = bars.encode_bars(spark, sf01).limit(2000).collect()
    for r in enc:
        obj = json.loads(r.value.decode())
        order = ["symbol", "vwap_price_per_sec", "volume_till_now", "size_per_sec", "last_data_time",
                 "isContinuous", "start", "end", "current_time"]
        assert list(obj) == [k for k in order if k in obj] and obj["current_time"] == "2025-09-12T00:00:00.000Z"
        assert r.key == (None if r.symbol is None else r.symbol.encode())


def test_bar_plan_is_one_hash_aggregate_shuffle_without_python(spark, sf01):
    plan = bars.vwap_bars_1h(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert plan.count("hashpartitioning(symbol") == 1
    assert "Python" not in plan and plan.count("from_json(") == 1


def test_partial_bars_conserve_traded_size(spark, sf01):
    from pyspark.sql import functions as F
    part = replay.stream_partial_bars(spark, sf01).agg(F.sum("size_per_sec")).first()[0]
    whole = bars.vwap_bars_1s(spark, sf01).agg(F.sum("size_per_sec")).first()[0]
    assert part == whole


def test_copies_are_folded_with_one_shuffle(spark, sf001_dir):
    from barsmith.operators.dedupe import first_copies
    from barsmith.operators.ticks import with_record_arrival
    from barsmith.sources import read_table
    copies = first_copies(with_record_arrival(read_table(spark, sf001_dir, "tick_records")))
    plan = copies._jdf.queryExecution().sparkPlan().toString() + copies._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(value") == 1


def test_digits_come_from_the_own_field_only(spark):
    from pyspark.sql import functions as F
    from barsmith.operators.ticks import with_payload
    texts = ['{"x":{"serial":1.5},"serial":2.25}', '{"serial":10000000.0,"x":[{"serial":3.5}]}',
             '{"note":"\\"serial\\":7.5 }{","serial" : 2.50}', '{"x":[[{"serial":1.5}]]}', '{"note":"' + "a]" * 50_000 + '","serial":1.50}']
    got = with_payload(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"), F.col("t"), ("serial",))
    assert [r.serial for r in got.orderBy("i").collect()] == ["2.25", "10000000.0", "2.50", None, "1.50"]
