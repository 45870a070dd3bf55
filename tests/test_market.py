"""The market as one line, symbols that move alike, recorded trades sent again,
and compacted tables. Trades are made up for these tests."""

import glob
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import SparkSession
from barsmith.operators.market import _best_peers, market_line, most_correlated, price_moves
from barsmith.operators.ticks import parse_ticks, shift_records
from barsmith.plans import charts
from barsmith.plans.common import DECODED_TICKS_SQL, with_views
from barsmith.schemas import RECORD_SCHEMA
from barsmith.streaming.sinks import UpsertTable
from tests.golden import EPOCH_US, T0, payload, record
from tests.helpers import assert_frames_equal, duck, spark_pdf

DAY_MS = 86_400_000


def made_ticks(spark, rows):
    """Ticks from (symbol, milliseconds, price), arriving in this order."""
    records = [record(payload(s, ms, p, 1, None, None), "k", 0, i, T0) for i, (s, ms, p) in enumerate(rows)]
    return parse_ticks(spark.createDataFrame(records, RECORD_SCHEMA), ("symbol", "price", "time"), with_arrival=True)


@pytest.mark.parametrize("job,sql,key", [(charts.market_line_1s, charts.MARKET_LINE_SQL, ["start"]),
                                         (charts.correlated_symbols, charts.CORRELATED_SYMBOLS_SQL, ["symbol", "rank"])],
                         ids=["line", "correlated"])
def test_table_equals_sql(spark, sf001_dir, job, sql, key):
    found = spark_pdf(job(spark, sf001_dir))
    assert len(found) > 0
    assert_frames_equal(found, duck(sf001_dir).sql(with_views(sql, ticks=DECODED_TICKS_SQL)).df(), key)


def test_market_line_of_hand_made_ticks(spark):
    rows = [("A", 100, 10.0), ("A", 100, 20.0), ("B", 1500, 4.0), ("B", 3000, 3.0), ("A", 3999, 10.0), ("A", 5000, 0.0), (None, 5000, 1.0),
            ("B", DAY_MS, 7.0)]
    found = market_line(made_ticks(spark, rows)).orderBy("start").drop("start").collect()
    assert [tuple(r) for r in found] == [(1, 200.0, 1, 0), (2, 150.0, 1, 0), (2, 87.5, 0, 1), (1, 100.0, 0, 0)]


def test_correlated_symbols_do_not_depend_on_blocks(spark):
    slot = 300_000
    wave = [100.0 + (i * i) % 7 for i in range(40)]
    rows = [(s, i * slot, scale * p) for i, p in enumerate(wave) for s, scale in (("A", 1.0), ("B", 3.0), ("b", 0.5))]
    rows += [("Down", i * slot, 1e4 / p) for i, p in enumerate(wave)] + [("Still", i * slot, 5.0) for i in range(40)]
    rows += [("Brief", i * slot, p) for i, p in enumerate(wave) if i > 20]
    moves = price_moves(made_ticks(spark, rows)).checkpoint()
    one, many = ([tuple(r) for r in most_correlated(moves, k=2, block_bytes=size).orderBy("symbol", "rank").collect()] for size in (1 << 25, 400))
    assert one == many == [("A", 1, "B", 1.0, 39), ("A", 2, "b", 1.0, 39), ("B", 1, "A", 1.0, 39), ("B", 2, "b", 1.0, 39),
                           ("Down", 1, "A", -1.0, 39), ("Down", 2, "B", -1.0, 39), ("b", 1, "A", 1.0, 39), ("b", 2, "B", 1.0, 39)]


def test_market_tables_of_no_ticks(spark):
    none = made_ticks(spark, [(None, 1, 1.0)])
    assert market_line(none).count() == 0 and most_correlated(price_moves(none)).count() == 0


def test_peers_of_many_symbols_are_found_in_little_memory():
    moves = np.random.default_rng(5).normal(size=(3000, 40))
    tracemalloc.start()
    row, peer, correlation, slots = _best_peers(moves, moves, True, 2, 30)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3000 * 3000 * 8 * 2  # two numbers per pair; the whole table takes several
    whole = np.round(np.corrcoef(moves), 6)
    np.fill_diagonal(whole, -np.inf)
    assert row.tolist() == np.repeat(np.arange(3000), 2).tolist() and (slots == 40).all() and (row != peer).all()
    assert np.allclose(correlation.reshape(-1, 2), -np.sort(-whole, axis=1)[:, :2], atol=2e-6)


def test_only_the_own_time_of_a_record_moves(spark):
    old, new = str(EPOCH_US).encode(), str(EPOCH_US + 2 * DAY_MS * 1000).encode()
    values = [
        (b'{"symbol":"A","time":%s,"price":1.50}', True),
        (b' { "x" : {"time":%s}, "time" : "%s" , "note":"\\"time\\":%s" }', None),
        (b'{"note":"\xc3\xa9 \\"time\\":5","time":%s}', True),
        (b'{"bad":"\xff","time":%s}', True),
        (b'{"symbol":"A","time":%s.5}', False), (b'{"time":%s', False), (b'{"symbol":"time"}', False), (b'', False), (None, False),
    ]
    rows, want = [], []
    for i, (text, moves) in enumerate(values):
        if moves is None:
            given, expected = text % (old, old, old), text % (old, new, old)
        else:
            given, expected = (text and text.replace(b"%s", x) for x in (old, new if moves else old))
        rows.append((b"k", given, "t", 0, i, T0, 1))
        want.append(expected)
    found = shift_records(spark.createDataFrame(rows, RECORD_SCHEMA), 2).orderBy("offset").collect()
    assert [r.value if r.value is None else bytes(r.value) for r in found] == want


def test_compaction_keeps_rows_and_later_revisions_win(spark, tmp_path, monkeypatch):
    table = UpsertTable(str(tmp_path / "bars"), ("k",))

    def batch(number, *rows):
        table.write(spark.createDataFrame(rows, "k string, v int"), number)

    def now():
        return sorted((tuple(r) for r in table.read(spark).collect()), key=repr)

    batch(0, ("a", 1), (None, 2))
    batch(1, ("a", 3), ("b", 4))
    before = now()
    table.compact(spark)
    table.compact(spark)
    assert now() == before == [("a", 3), ("b", 4), (None, 2)]
    batch(0, ("a", 99), ("z", 99))  # folded micro-batches are no longer read
    assert now() == before
    batch(2, ("b", 5), ("c", None))
    after = [("a", 3), ("b", 5), ("c", None), (None, 2)]
    with monkeypatch.context() as broken:
        broken.setattr(SparkSession, "createDataFrame", lambda *_: 1 / 0)  # stops once the new files are there
        with pytest.raises(ZeroDivisionError):
            table.compact(spark)
    assert now() == after
    table.compact(spark)
    assert now() == after
