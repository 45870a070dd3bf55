"""How symbols move together: the whole market as one line, and the symbols
whose prices go alongside each other."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import duration_micros, floor_time, utc_day

_DAY = 86_400_000_000
_CHUNK = 1 << 20  # doubles that one step in a Python worker makes at a time


def _closing_prices(ticks: DataFrame, width) -> DataFrame:
    """First and last price of each symbol and ``width`` bucket of event time
    that holds a tick with a finite price above 0; ties go by arrival."""
    at = F.struct("time", "arrival")
    return (ticks.where("symbol IS NOT NULL AND time IS NOT NULL AND price > 0 AND price < double('Infinity')")
            .groupBy("symbol", floor_time(F.col("time"), width).alias("start"))
            .agg(F.min_by("price", at).alias("opened"), F.max_by("price", at).alias("price")))


def market_line(ticks: DataFrame, width="1 second") -> DataFrame:
    """One row per ``width`` bucket in which any symbol has a tick: the mean of
    all symbols' latest prices in percent of their first price of that day
    (``line``), the number of ``symbols`` that have traded that day, and how
    many have ``risen`` or ``fallen`` since their first price.

    A symbol adds only its change since its previous bucket, so a running sum
    over a day's buckets covers all symbols without a row for each of them."""
    own = Window.partitionBy("symbol", "day").orderBy("start")
    first = F.first("opened").over(own)
    states = {"ratio": F.col("price") / first, "up": (F.col("price") > first).cast("int"), "down": (F.col("price") < first).cast("int"),
              "one": F.lit(1)}
    by_symbol = _closing_prices(ticks, width).withColumn("day", utc_day(F.col("start"))).withColumns(states)
    changes = by_symbol.select("day", "start", *[(F.col(c) - F.coalesce(F.lag(c).over(own), F.lit(0))).alias(c) for c in states])
    steps = changes.groupBy("day", "start").agg(*[F.sum(c).alias(c) for c in states])
    so_far = Window.partitionBy("day").orderBy("start")
    total = {c: F.sum(c).over(so_far) for c in states}
    return steps.select("start", total["one"].alias("symbols"), (100 * total["ratio"] / total["one"]).alias("line"),
                        total["up"].alias("risen"), total["down"].alias("fallen"))


def price_moves(ticks: DataFrame, width="5 minutes") -> DataFrame:
    """``symbol`` and ``moves``: the logarithm of the price change from each
    ``width`` slot to the next, from the market's first to its last slot of
    each day, end to end as doubles. A quiet slot repeats the price before it;
    before a symbol's first tick of the day its moves are NaN."""
    step = duration_micros(width)
    slots = _closing_prices(ticks, width).select("symbol", "price", F.floor(F.unix_micros("start") / F.lit(step)).alias("slot"))
    day = F.floor(F.col("slot") * step / F.lit(_DAY))
    days = slots.groupBy(day.alias("day")).agg(F.min("slot"), F.max("slot")).orderBy("day").collect()  # a row per day
    lengths = [last - first + 1 for _, first, last in days]
    starts = np.array([first for _, first, _ in days], np.int64)
    places = np.cumsum([0, *lengths])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = max(1, _CHUNK // int(places[-1]))
            for part in (batch[i:i + rows] for i in range(0, len(batch), rows)):
                out = []
                for slot, ticked in zip(part["slot"], part["price"], strict=True):
                    which = np.searchsorted(starts, slot, side="right") - 1
                    price = np.full(places[-1], np.nan)
                    price[places[which] + slot - starts[which]] = np.log(ticked)
                    moves = [np.diff(pd.Series(price[a:b]).ffill().to_numpy()) for a, b in zip(places, places[1:], strict=False)]
                    out.append(np.concatenate(moves).tobytes())
                yield pd.DataFrame({"symbol": part["symbol"], "moves": out})

    by_symbol = slots.groupBy("symbol").agg(F.collect_list(F.struct("slot", "price")).alias("prices"))
    # Two lists of numbers reach Python as arrays; a list of structs would become an object for each slot.
    return by_symbol.select("symbol", "prices.slot", "prices.price").mapInPandas(run, "symbol string, moves binary")


def _correlations(a: np.ndarray, b: np.ndarray, least_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``a`` with each of ``b`` over the
    slots that both have, and the number of those slots. Too few slots, or
    moves that are all equal, give -inf."""
    has_a, has_b = (~np.isnan(x) * 1.0 for x in (a, b))
    a, b = np.nan_to_num(a), np.nan_to_num(b)
    n = has_a @ has_b.T
    some = np.maximum(n, 1)
    sum_a, sum_b, square_a, square_b = a @ has_b.T, has_a @ b.T, a ** 2 @ has_b.T, has_a @ (b ** 2).T
    spread_a, spread_b = square_a - sum_a ** 2 / some, square_b - sum_b ** 2 / some
    usable = (n >= least_slots) & (spread_a > 1e-12 * square_a) & (spread_b > 1e-12 * square_b)
    scale = np.sqrt(np.where(usable, spread_a * spread_b, 1))
    return np.where(usable, np.round((a @ b.T - sum_a * sum_b / some) / scale, 6), -np.inf), n


def _best_peers(a: np.ndarray, b: np.ndarray, same: bool, k: int, least_slots: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows of ``b`` that correlate most with each row of ``a``, but not a
    row with itself where both are the ``same``: row in ``a``, row in ``b``,
    correlation, slots. Only some rows of ``a`` meet all of ``b`` at a time, so
    memory doesn't grow with the number of pairs."""
    rows, out = max(1, _CHUNK // max(1, len(b))), []
    for i in range(0, max(1, len(a)), rows):
        found, n = _correlations(a[i:i + rows], b, least_slots)
        if same:
            own = np.arange(len(found))
            found[own, i + own] = -np.inf
        top = np.argsort(-found, axis=1, kind="stable")[:, :k]
        row, top = np.repeat(np.arange(len(top)), top.shape[1]), top.ravel()
        live = found[row, top] > -np.inf
        row, top = row[live], top[live]
        out.append((i + row, top, found[row, top], n[row, top].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def most_correlated(moves: DataFrame, k: int = 10, least_slots: int = 30, block_bytes: int = 1 << 25,
                    block_symbols: int = 1 << 12) -> DataFrame:
    """The ``k`` symbols whose ``price_moves`` correlate most with each
    symbol's own: ``symbol``, ``rank`` (from 1, ties by peer), ``peer``,
    ``correlation`` and ``slots``. ``moves`` is read twice, so it should be a
    written table.

    Symbols are dealt into blocks of about ``block_bytes`` of moves and at most
    about ``block_symbols``. Each pair of blocks is a task of its own that passes
    on only its ``k`` best per symbol."""
    size, symbols = moves.agg(F.sum(F.length("moves")), F.count("*")).first()
    blocks = max(1, -(-(size or 0) // block_bytes), -(-symbols // block_symbols))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = (moves.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))

    def best(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("symbol", ignore_index=True)
        values = np.stack([np.frombuffer(m) for m in pair["moves"]])
        names, block = pair["symbol"].to_numpy(), pair["block"].to_numpy()
        i, j = int(pair["i"][0]), int(pair["j"][0])
        out = []
        for here, there in {(i, j), (j, i)}:
            a, b = np.flatnonzero(block == here), np.flatnonzero(block == there)
            row, top, correlation, slots = _best_peers(values[a], values[b], here == there, k, least_slots)
            out.append(pd.DataFrame({"symbol": names[a[row]], "peer": names[b[top]], "correlation": correlation, "slots": slots}))
        return pd.concat(out)

    pairs = dealt.groupBy("i", "j").applyInPandas(best, "symbol string, peer string, correlation double, slots bigint")
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("symbol", "rank", "peer", "correlation", "slots"))
