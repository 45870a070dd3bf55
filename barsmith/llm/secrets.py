"""Find credentials in texts by pattern and by tests of randomness, with
DataFrame functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds of credentials, in the order in which spans with one start are listed.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# Symbols of each encoding in code order.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
_CELLS = 8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``end`` (code
    points, end exclusive) and ``value``. What lies between the matches gives
    their places."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value")))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), done["out"]).otherwise(
            F.concat(done["out"], found)).alias("out"))

    listed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda done: done["out"])
    return F.when(text.rlike(pattern), listed).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by a logistic approximation that is
    within 0.0002."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def encoding(value: Column) -> Column:
    """The encoding that a string looks like, or null for words and names:
    encoded bytes of this length hold digits and letters."""
    return (F.when(value.rlike("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$|^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"), "hex")
            .when(value.rlike("^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$"), "base32")
            .when(value.rlike("^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$|^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$"), "base36")
            .when(value.rlike("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"), "base64"))


def randomness(value: Column) -> Column:
    """Probability of a string at least this uneven if it encodes random
    bytes; null without an inferred encoding.

    Three tests are joined by Fisher's method: chi-squared uniformity over
    eight equal ranges of the alphabet, the number of runs above and below its
    middle, and the serial correlation of neighbouring symbols."""
    kind = encoding(value)
    plain = (F.when(kind.isin("hex", "base36"), F.lower(value)).when(kind == "base64", F.translate(value, "-_", "+/"))
             .otherwise(value))
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), kind)
    places = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""),
                         lambda c: (F.instr(alphabet, c) - 0.5) / F.length(alphabet))

    def total(x: Column, each) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda s, v: s + each(v).cast("double"))

    def tests(x: Column) -> Column:
        n = F.size(x).cast("double")
        cells = F.array(*[F.lit(i) for i in range(_CELLS)])
        chi = total(cells, lambda i: F.pow(total(x, lambda v: F.floor(v * _CELLS) == i) - n / _CELLS, 2)) * _CELLS / n
        free = _CELLS - 1
        uneven = _upper_tail((F.pow(chi / free, 1 / 3) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)
        next_to = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1),
                             lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = total(x, lambda v: v >= 0.5)
        expected = 2 * high * (n - high) / n
        runs = total(next_to, lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5))
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01)))
        clumped = F.least(F.lit(1.0), 2 * _upper_tail(F.abs(runs - expected) / spread))
        mean = total(x, lambda v: v) / n
        serial = F.try_divide(total(next_to, lambda p: (p["a"] - mean) * (p["b"] - mean)),
                              total(x, lambda v: F.pow(v - mean, 2)))
        linked = F.least(F.lit(1.0), 2 * _upper_tail(F.abs(F.coalesce(serial, F.lit(1.0))) * F.sqrt(n)))
        half = -(F.log(uneven) + F.log(clumped) + F.log(linked))
        return F.exp(-half) * (1 + half + half * half / 2)

    return F.when(kind.isNotNull(), _let(places, tests))


def _outside(match: Column, others: Column) -> Column:
    """The parts of ``match`` of 20 or more characters that no match of
    ``others`` covers."""
    over = F.filter(others, lambda b: (b["start"] < match["end"]) & (match["start"] < b["end"]))

    def part(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"),
                        match["value"].substr(start - match["start"] + 1, end - start).alias("value"))

    def step(done: Column, b: Column) -> Column:
        return F.struct(F.greatest(done["at"], b["end"]).alias("at"),
                        F.concat(done["out"], F.array(part(done["at"], b["start"]))).alias("out"))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    parts = F.aggregate(F.array_sort(over), F.struct(match["start"].alias("at"), none.alias("out")), step,
                        lambda done: F.concat(done["out"], F.array(part(done["at"], match["end"]))))
    return F.when(F.size(over) == 0, F.array(match)).otherwise(F.filter(parts, lambda p: p["end"] - p["start"] >= 20))


def _scan(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_found``, the matches of each kind, and ``_tested``, what the
    other kinds leave of random-looking strings, with the probability ``p`` of
    its unevenness."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    assign = F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= 6)
    found = F.struct(assign.alias("assign"), _matches(text, ACCESS).alias("access"), _matches(text, HEX).alias("hex"),
                     _matches(text, RANDOM).alias("random"))
    # A generator computes its input once; plain columns would be copied into every later use.
    scanned = docs.withColumn("_found", F.explode(F.array(found)))
    base = F.concat("_found.assign", "_found.access", "_found.hex")
    apart = F.flatten(F.transform("_found.random", lambda m: _outside(m, base)))
    tested = F.filter(F.transform(apart, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), randomness(m["value"]).alias("p"))), lambda m: m["p"].isNotNull())
    return scanned.withColumn("_tested", F.explode(F.array(tested)))


def _length_class(match: Column) -> Column:
    return F.floor(F.log2((match["end"] - match["start"]).cast("double"))).cast("int")


def ordinary_cutoffs(docs: DataFrame, text_col: str = "text", false_discovery: float = 0.05) -> dict[int, float]:
    """For each length class (a power of two), the probability up to which
    strings are set aside as ordinary text.

    Among the strings set aside, a share of ``false_discovery`` at most is
    expected to be random (Benjamini-Hochberg over all strings of the class).
    Classes are judged apart because short strings give the tests little
    power. Strings are counted in steps of an eighth of a power of two, so
    only a few hundred counts are ever compared."""
    strings = _scan(docs.select(text_col), text_col).select(F.explode("_tested").alias("m"))
    steps = strings.groupBy(_length_class(F.col("m")).alias("size"),
                            F.floor(-8 * F.log2("m.p")).cast("int").alias("step")).count()
    beyond = Window.partitionBy("size").orderBy(F.desc("step"))
    cut = (steps.withColumn("hits", F.sum("count").over(beyond))
           .withColumn("all", F.sum("count").over(Window.partitionBy("size")))
           .where(F.pow(F.lit(2.0), -F.col("step") / 8) * F.col("all") <= false_discovery * F.col("hits"))
           .groupBy("size").agg(F.min("step").alias("step")))
    return {r["size"]: 2.0 ** (-r["step"] / 8) for r in cut.collect()}  # a row per power of two


def find_secrets(docs: DataFrame, text_col: str = "text", cutoffs: dict[int, float] | None = None) -> DataFrame:
    """Add ``secrets`` to ``docs``: the spans found in each whole text, as
    structs of ``start``, ``kind_no`` (place in ``KINDS``) and ``end`` in code
    points, in that order.

    Kinds ``assign``, ``access`` and ``hex`` are patterns; ``random`` are long
    strings, or parts of them, outside those that pass as encoded random bytes. ``cutoffs`` come
    from ``ordinary_cutoffs`` over the same texts unless given. A null or
    empty text has no spans; repeated rows get the same. Columns named
    ``secrets``, ``_found`` and ``_tested`` are replaced."""
    docs = docs.drop("secrets", "_found", "_tested")
    cutoffs = ordinary_cutoffs(docs, text_col) if cutoffs is None else cutoffs
    table = F.create_map(*[F.lit(x) for pair in {0: 0.0, **cutoffs}.items() for x in pair])

    def spans(kind: int, matches: Column) -> Column:
        return F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind_no"), m["end"].alias("end")))

    odd = F.filter("_tested", lambda m: m["p"] > F.coalesce(F.try_element_at(table, _length_class(m)), F.lit(0.0)))
    every = F.concat(*[spans(i, F.col(f"_found.{k}")) for i, k in enumerate(KINDS[:3])], spans(3, odd))
    return _scan(docs, text_col).withColumn("secrets", F.explode(F.array(F.array_sort(every)))).drop("_found", "_tested")


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span that ``find_secrets`` finds replaced by
    ``mask``; overlapping spans become one. Other texts stay as they are."""
    text = F.col(text_col)

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(apart, F.concat(
            done["out"], text.substr(done["at"] + 1, span["start"] - done["at"]), F.lit(mask))).otherwise(done["out"]).alias("out"))

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda done: F.concat(
        done["out"], text.substr(done["at"] + 1, F.length(text))))
    found = find_secrets(docs, text_col)
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, masked).otherwise(text)).select(*docs.columns)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the number of spans of each
    pattern (``n_assign``, ``n_access``, ``n_hex``) and of ``n_random``,
    ``base_sha256`` (digest of the pattern spans) and ``spans`` (all of them),
    written ``kind:start:end`` and joined by commas."""
    found = find_secrets(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind_no"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", number(0), number(1), number(2), F.sha2(written(F.filter("secrets", lambda s: s["kind_no"] < 3)), 256)
                        .alias("base_sha256"), written(F.col("secrets")).alias("spans"), number(3))
