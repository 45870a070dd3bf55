"""Byte-pair encoding and decoding of whole texts.

A text is cut into pieces, and each distinct piece is merged once per worker:
a segment tree over the ranks of its adjacent pairs has the leftmost
lowest-ranked merge at its root, and every merge updates three leaves and the
nodes above them. Known pieces are looked up."""

import hashlib
import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm import scan

_NONE = np.int64(1) << np.int64(62)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where printable, else the next one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def default_tokenizer() -> bytes:
    """Content of the byte-level tokenizer file in the folder TOKENIZER_DIR.
    Read on the driver; workers get the bytes with their task."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return f.read()


class Merges:
    """The merge rules of a byte-level vocabulary."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in pairs] + [0], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = np.append(keys[order], _NONE), np.append(order, len(order))
        self.of_byte = np.array([vocab[c] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(letters)}
        self.text_of = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.text_of[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
        for token, i in self.special.items():
            self.text_of[i] = token.encode()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``_NONE`` where no rule merges it."""
        key = left << 32 | right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], _NONE)


def _merge_equal_size(rules: Merges, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Merge the rows of ``ids`` (pieces padded to a power of two) and return
    them with -1 where a symbol was merged into its left neighbour."""
    n, width = ids.shape
    depth = width.bit_length() - 1
    at = np.arange(width)
    after = np.where(at + 1 < lengths[:, None], at + 1, width)
    before = np.broadcast_to(np.where(at > 0, at - 1, width), ids.shape).copy()
    before = np.concatenate([before, np.zeros((n, 1), np.int64)], axis=1)  # the last column takes writes past the end
    after = np.concatenate([after, np.full((n, 1), width)], axis=1)
    ids = np.concatenate([np.where(at < lengths[:, None], ids, -1), np.full((n, 1), -1)], axis=1)
    # Leaf i holds rank * width + i of the pair that starts at symbol i.
    tree = np.full((n, 2 * width), _NONE)
    first = rules.rank(ids[:, :-2], ids[:, 1:-1]) if width > 1 else np.zeros((n, 0), np.int64)
    tree[:, width:2 * width - 1] = np.where((first < _NONE) & (at[1:] < lengths[:, None]), first * width + at[:-1], _NONE)
    for level in reversed(range(depth)):
        lo, hi = 1 << level, 2 << level
        tree[:, lo:hi] = np.minimum(tree[:, 2 * lo:2 * hi:2], tree[:, 2 * lo + 1:2 * hi:2])
    flat, sym, nxt, prv = tree.ravel(), ids.ravel(), after.ravel(), before.ravel()
    row = np.arange(n)
    while True:
        root = flat[row * 2 * width + 1]
        open_ = root < _NONE
        row, root = row[open_], root[open_]
        if not len(row):
            return ids[:, :width]
        base, node = row * (width + 1), row * 2 * width
        here = root & (width - 1)
        gone = nxt[base + here]
        then, left = nxt[base + gone], prv[base + here]
        sym[base + here] = rules.merged[root >> depth]
        sym[base + gone] = -1
        nxt[base + here] = then
        prv[base + then] = here
        now = sym[base + here]
        rank = np.where(then < width, rules.rank(now, sym[base + then]), _NONE)
        flat[node + width + here] = np.where(rank < _NONE, rank * width + here, _NONE)
        flat[node + width + gone] = _NONE
        has = left < width
        rank = np.where(has, rules.rank(sym[base + left], now), _NONE)
        left = np.where(has, left, here)
        spot = node + width + left
        flat[spot] = np.where(has, np.where(rank < _NONE, rank * width + left, _NONE), flat[spot])
        for leaf in (left, here, gone):
            up = leaf + width
            for _ in range(depth):
                up = up >> 1
                flat[node + up] = np.minimum(flat[node + 2 * up], flat[node + 2 * up + 1])


def merge_pieces(rules: Merges, pieces: Sequence[bytes]) -> list[np.ndarray]:
    """Token ids of each piece, by merging the leftmost lowest-ranked pair
    until no rule applies."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
    size = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for bits in np.unique(size):
        some = np.flatnonzero((size == bits) & (lengths > 0))
        if not len(some):
            continue
        width = 1 << int(bits)
        padded = b"".join(pieces[i].ljust(width, b"\0") for i in some)
        ids = rules.of_byte[np.frombuffer(padded, np.uint8).reshape(len(some), width)]
        ids = _merge_equal_size(rules, ids, lengths[some])
        kept = ids >= 0
        for i, tokens in zip(some, np.split(ids[kept].astype(np.int32), np.cumsum(kept.sum(1))[:-1]), strict=True):
            out[i] = tokens
    return out


class PieceTable:
    """Encodes texts piece by piece and remembers the ids of known pieces.

    ``encode`` gives the ids of pieces not seen before. The table is a hash
    table in flat arrays with 64-bit piece hashes as keys; every hit is compared
    with the piece's own characters. At ``most`` pieces it starts anew, so its
    memory is bounded. ``cut`` marks the first character of each piece, given
    the code points of the texts and a mark at the start of each text; by
    default pieces are those of byte-level BPE."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], special: dict[str, int], most: int = (1 << 19) - 1,
                 cut: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None):
        self._encode, self._special, self._most, self._cut = encode, special, most, cut
        self._clear()

    def _clear(self) -> None:
        slots = 4 << self._most.bit_length()
        self._keys, self._at = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self._count = 0
        self._start, self._length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._ids, self._used = np.zeros(1 << 18, np.int32), 0
        self._chars, self._written = np.zeros(1 << 18, np.uint32), 0
        self._text = np.zeros((2, 1 << 16), np.int64)  # first character and size of each piece

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each known piece, -1 for the others."""
        mask = np.uint64(len(self._keys) - 1)
        slot = hashes & mask
        key = self._keys[slot]
        out = np.where(key == hashes, self._at[slot], -1)
        open_ = np.flatnonzero((key != hashes) & (key != 0))
        while len(open_):
            slot[open_] = (slot[open_] + np.uint64(1)) & mask
            key = self._keys[slot[open_]]
            hit = key == hashes[open_]
            out[open_[hit]] = self._at[slot[open_[hit]]]
            open_ = open_[~hit & (key != 0)]
        return out

    def _add(self, hashes: np.ndarray, pieces: list[np.ndarray], tokens: list[np.ndarray]) -> None:
        """Add new pieces, given as code points, with distinct hashes."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        while len(self._chars) < self._written + sizes.sum():
            self._chars = np.concatenate([self._chars, np.zeros_like(self._chars)])
        while self._text.shape[1] < self._count + len(pieces):
            self._text = np.concatenate([self._text, np.zeros_like(self._text)], axis=1)
        self._text[:, self._count:self._count + len(pieces)] = self._written + np.cumsum(sizes) - sizes, sizes
        self._chars[self._written:self._written + sizes.sum()] = np.concatenate(pieces)
        self._written += int(sizes.sum())
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        total, count = self._used + int(lengths.sum()), self._count + len(tokens)
        while len(self._ids) < total:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._start) < count:
            self._start, self._length = (np.concatenate([x, np.zeros_like(x)]) for x in (self._start, self._length))
        self._ids[self._used:total] = np.concatenate(tokens)
        self._start[self._count:count] = self._used + np.cumsum(lengths) - lengths
        self._length[self._count:count] = lengths
        mask, slot, left = np.uint64(len(self._keys) - 1), hashes.copy(), np.arange(len(hashes))
        slot &= mask
        while len(left):
            free = left[self._keys[slot[left]] == 0]
            self._keys[slot[free]] = hashes[free]  # of several that want a slot, one gets it
            done = self._keys[slot[left]] == hashes[left]
            self._at[slot[left[done]]] = self._count + left[done]
            left = left[~done]
            slot[left] = (slot[left] + np.uint64(1)) & mask
        self._used, self._count = total, count

    def __call__(self, texts: Sequence[str], chunk: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of the texts end to end and the number for each text, in
        runs of texts with about ``chunk`` characters."""
        at = 0
        while at < len(texts):
            stop, size = at, 0
            while stop < len(texts) and (size < chunk or stop == at):
                size += len(texts[stop])
                stop += 1
            yield self._encode_run(texts[at:stop])
            at = stop

    def _encode_run(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        first = np.zeros(len(chars) + 1, bool)
        first[offsets] = True
        marks = []
        for token in self._special:
            spot = joined.find(token)
            while spot >= 0:
                if not first[spot + 1:spot + len(token)].any():  # not across two texts
                    marks.append((spot, spot + len(token)))
                spot = joined.find(token, spot + 1)
        for lo, hi in marks:
            first[[lo, hi]] = True
        first = first[:-1]
        starts = (self._cut or scan.piece_starts)(chars, first)
        for lo, hi in marks:
            starts[lo + 1:hi] = False
        if self._cut is None:
            self._settle(joined, chars, first, starts)
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(chars))
        hashes = scan.span_hashes(chars, begin, end) | np.uint64(1)
        number = self._find(hashes)
        new, where = np.unique(hashes[number < 0], return_index=True)
        if len(new):
            if self._count + len(new) > self._most and self._count:
                self._clear()
                return self._encode_run(texts)
            where = np.flatnonzero(number < 0)[where]
            pieces = [joined[a:b] for a, b in zip(begin[where].tolist(), end[where].tolist(), strict=True)]
            while len(self._keys) < 2 * len(new):
                self._keys, self._at = np.zeros(2 * len(self._keys), np.uint64), np.zeros(2 * len(self._at), np.int32)
            self._add(new, [chars[a:b] for a, b in zip(begin[where].tolist(), end[where].tolist(), strict=True)],
                      self._encode_new(pieces))
            number = self._find(hashes)
        piece_of = np.searchsorted(begin, offsets)
        if not self._same(number, chars, end - begin):
            pieces = [joined[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            distinct = [*dict.fromkeys(pieces)]
            known = dict(zip(distinct, self._encode_new(distinct), strict=True))
            tokens = [known[p] for p in pieces]
            return np.concatenate(tokens), np.diff(np.cumsum([0, *map(len, tokens)])[piece_of])
        length = self._length[number]
        upto = np.cumsum(length)
        take = np.repeat(self._start[number] - upto + length, length) + np.arange(upto[-1])
        return self._ids[take], np.diff(np.append(0, upto)[piece_of])

    def _same(self, number: np.ndarray, chars: np.ndarray, size: np.ndarray) -> bool:
        """Whether the known pieces ``number`` are those that ``chars`` consists
        of. Two pieces may share a hash."""
        start, known = self._text[:, number]
        if not np.array_equal(known, size):
            return False
        at = np.cumsum(size) - size
        return np.array_equal(self._chars[np.repeat(start - at, size) + np.arange(len(chars))], chars)

    def _encode_new(self, pieces: list[str]) -> list[np.ndarray]:
        plain = [p for p in pieces if p not in self._special]
        ids = iter(self._encode(plain))
        return [np.array([self._special[p]], np.int32) if p in self._special else next(ids) for p in pieces]

    def _settle(self, joined: str, chars: np.ndarray, first: np.ndarray, starts: np.ndarray) -> None:
        """Let the tokenizers library cut texts with characters whose class
        depends on the Unicode version."""
        odd = np.flatnonzero(scan.char_classes()[chars] == scan.UNSETTLED)
        if not len(odd):
            return
        from tokenizers.pre_tokenizers import ByteLevel

        cut, edges = ByteLevel(add_prefix_space=False), np.append(np.flatnonzero(first), len(chars))
        for i in np.unique(np.searchsorted(edges, odd, side="right") - 1):
            lo, hi = int(edges[i]), int(edges[i + 1])
            starts[lo:hi] = False
            starts[[lo + a for _, (a, _) in cut.pre_tokenize_str(joined[lo:hi])]] = True


@cache
def _segment_tree_encoder(tokenizer: bytes) -> tuple[Merges, PieceTable]:
    rules = Merges(tokenizer)
    return rules, PieceTable(lambda pieces: merge_pieces(rules, [p.encode() for p in pieces]), rules.special)


def encode(texts: Sequence[str], tokenizer: bytes) -> Iterator[np.ndarray]:
    """Token ids of each text, as the tokenizer file's library gives them
    without added special tokens."""
    for ids, counts in _segment_tree_encoder(tokenizer)[1](texts):
        yield from np.split(ids, np.cumsum(counts)[:-1])


def decode(ids: np.ndarray, tokenizer: bytes) -> str:
    """Text of the token ids, special tokens included."""
    text_of = _segment_tree_encoder(tokenizer)[0].text_of
    return b"".join(map(text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               tokenizer: bytes | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers), ``decoded_sha256`` and ``lossless`` (the decoded text is
    the text), with ``keep_ids`` also ``token_ids``. A null text counts as
    empty; repeated rows stay repeated. Other columns are ignored."""
    tokenizer = tokenizer or default_tokenizer()
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            out = []
            for text, ids in zip(texts, encode(texts, tokenizer), strict=True):
                back = decode(ids, tokenizer)
                out.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                            hashlib.sha256(back.encode()).hexdigest(), back == text, *([ids] if keep_ids else [])))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.bool_(), *([pa.list_(pa.int32())] if keep_ids else [])]
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "lossless", *(["token_ids"] if keep_ids else [])]
    return rows.mapInArrow(run, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, "
                                "lossless boolean" + ", token_ids array<int>" * keep_ids)
