"""Toxicity classifier that is indifferent to which group a text names.

Logistic regression on the presence of words and word beginnings. In training,
identity terms of labelled texts are swapped for others of their kind, and
every change of score that this causes is penalised."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm import scan

# Terms that name groups of people, by kind; a term is swapped within its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "foreigners", "citizens", "natives"),
    ("blind", "deaf", "disabled", "paralysed"),
    ("old", "young", "elderly", "teenage"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische", "flüchtlinge"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "réfugiés", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "refugiados", "inmigrantes"),
)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word and of every word's first five
    bytes, in lower case. Words are runs of letters and digits."""
    data, offsets = scan.utf8(texts)
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    if len(data):  # capitals U+00C0 to U+00DE: second byte after C3
        accent = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        lower[1:][accent] += np.uint8(32)
    starts, ends, upto = scan.runs(_LETTER[data], offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(upto))
    long = ends - starts > 5
    return (np.concatenate([text, text[long]]),
            np.concatenate([scan.span_hashes(lower, starts, ends),
                            scan.span_hashes(lower, starts[long], starts[long] + 5) ^ np.uint64(1)]))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return np.concatenate([np.zeros(0), *[self._scores(texts[a:b]) for a, b in scan.chunks(texts)]])

    def _scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.intercept)
        if len(self.features) and len(texts):
            near = np.zeros(1 << 20, bool)
            near[self.features & np.uint64(len(near) - 1)] = True
            text, feature = _features(texts)
            some = near[feature & np.uint64(len(near) - 1)]
            text, feature = text[some], feature[some]
            at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            known = self.features[at] == feature
            pairs = np.unique(text[known] * len(self.features) + at[known])
            np.add.at(total, pairs // len(self.features), self.weights[pairs % len(self.features)])
        return 1 / (1 + np.exp(-total))


def _swaps(terms: Sequence[Sequence[str]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of each term and of the next term of its kind."""
    def of(term: str) -> np.ndarray:
        return np.unique(_features(pa.array([term]))[1])

    return [(of(kind[i]), of(kind[(i + 1) % len(kind)])) for kind in terms for i in range(len(kind))]


def _curvature(x: np.ndarray) -> float:
    """Slightly more than the largest eigenvalue of the mean outer product of
    the rows of ``x``, by power iteration."""
    top, v = 0.0, np.ones(x.shape[1], np.float32)
    for _ in range(30 if x.size else 0):
        v = x.T @ (x @ v) / len(x)
        top = float(np.linalg.norm(v))
        v /= max(top, 1e-30)
    return 1.1 * top


def fit(rows: Sequence[np.ndarray], toxic: np.ndarray, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        most_features: int = 1024, fairness: float = 10.0, sparsity: float = 3e-5, steps: int = 400) -> ToxicityModel:
    """Fit the model to texts given by their distinct features.

    Features that tell the classes apart by at least three standard errors
    compete, the ``most_features`` strongest at most. The loss is the mean
    logistic loss, plus ``fairness`` times the mean squared change of score
    when a text's identity terms are swapped, plus ``sparsity`` times the sum
    of absolute weights. Without texts of both classes, the score is the share
    of toxic ones (a half without any text)."""
    n, bad = len(toxic), float(toxic.sum())
    share = np.clip(bad / n if n else 0.5, 1e-3, 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    if not 0 < bad < n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)
    every = np.concatenate(rows)
    row = np.repeat(np.arange(n), [len(r) for r in rows])
    names, number, count = np.unique(every, return_inverse=True, return_counts=True)
    in_bad = np.bincount(number, toxic[row], len(names))
    p = count / n
    z = np.abs(in_bad / bad - (count - in_bad) / (n - bad)) / np.sqrt(p * (1 - p) * (1 / bad + 1 / (n - bad)) + 1e-12)
    swaps = _swaps(terms)
    named = np.isin(names, np.concatenate([np.zeros(0, np.uint64), *[a for a, _ in swaps]]))
    z[(count < 2) | (z < 3)] = 0
    z[named & (z > 0)] += 1e6  # terms that matter are always watched
    best = np.argsort(-z, kind="stable")[:most_features]
    best = np.sort(best[z[best] > 0])
    column = np.full(len(names), -1)
    column[best] = np.arange(len(best))
    x = np.zeros((n, len(best)), np.float32)
    x[row[column[number] >= 0], column[number][column[number] >= 0]] = 1
    change = []
    for old, new in swaps:
        old, new = (np.flatnonzero(np.isin(names[best], f)) for f in (old, new))
        if len(old) or len(new):
            has = x[x[:, old].all(1)] if len(old) else x[:0]
            other = has.copy()
            other[:, old] = 0
            other[:, new] = 1
            change.append(other - has)
    change = np.concatenate([np.zeros((0, len(best)), np.float32), *change])
    w, b = np.zeros(len(best), np.float32), prior
    look_w, look_b, pace = w, b, 1.0
    step = 1 / (_curvature(x) / 4 + 0.25 + 2 * fairness * _curvature(change))
    for _ in range(steps):
        off = (1 / (1 + np.exp(-(x @ look_w + np.float32(look_b)))) - toxic).astype(np.float32)
        slope = x.T @ off / np.float32(n)
        if len(change):
            slope += np.float32(2 * fairness) * (change.T @ (change @ look_w)) / np.float32(len(change))
        new_w = look_w - np.float32(step) * slope
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - np.float32(step * sparsity), 0)
        new_b = look_b - step * float(off.mean())
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = float((pace - 1) / new_pace)
        look_w, look_b = new_w + np.float32(ahead) * (new_w - w), new_b + ahead * (new_b - b)
        w, b, pace = new_w, new_b, new_pace
    used = w != 0
    return ToxicityModel(names[best][used], w[used].astype(float), float(b))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample_rows: int = 10_000,
                   **options) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled rows, picked by a hash of
    their ids. ``usable`` restricts the label rows; rows without an id, a
    label or a matching document are left out. Only the distinct features of
    the sampled texts reach the driver."""
    rows = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"),
                         (F.lit(True) if usable is None else usable).alias("_use"))
    sample = (rows.where("_use AND _id IS NOT NULL AND _label IS NOT NULL").drop("_use")
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = []
            for lo, hi in scan.chunks(batch.column("_text")):
                text, feature = _features(batch.column("_text")[lo:hi])
                order = np.argsort(text, kind="stable")
                parts = np.split(feature[order], np.searchsorted(text[order], np.arange(1, hi - lo)))
                each += [np.unique(p).tobytes() for p in parts]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_label").cast(pa.int32()),
                                              pa.array(each, pa.binary())], ["id", "label", "features"])

    id_type = texts.schema["_id"].dataType.simpleString()
    found = texts.mapInArrow(read, f"id {id_type}, label int, features binary").toArrow().sort_by(
        [("id", "ascending"), ("label", "ascending")])
    features = [np.frombuffer(f, np.uint64) for f in found.column("features").to_pylist()]
    return fit(features, (found.column("label").to_numpy() > 0).astype(float), **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) of each whole text to ``docs``. A null or
    empty text gets the score of a text without any known word. A column of
    that name is replaced; repeated rows get the same score."""
    kept = docs.drop("toxicity")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, toxicity double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(text_col)))],
                                             [*batch.schema.names, "toxicity"])

    return kept.mapInArrow(score, schema)
