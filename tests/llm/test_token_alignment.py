"""Aligned tokens against plain Python over whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barsmith.llm.bpe import byte_letters
from barsmith.llm.jobs import align_documents
from barsmith.llm.token_alignment import align_tokens, count_pairs
from tests.llm.test_text import docs, odd_texts


def tokens_of(text, a_library, b_library):
    """Ids and bytes of both sides' tokens, none if either changes the text."""
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    if not text:
        return [], []
    a = [(i, bytes(byte_of[c] for c in a_library.id_to_token(i))) for i in a_library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(b_library.id_to_piece(i)[3:5], 16)]) if b_library.is_byte(i)
          else b_library.id_to_piece(i).replace("▁", " ").encode()) for i in b_library.encode(text)]
    whole = (" " + text).encode()
    return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    b_library = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    links, groups, sizes = [], [], []
    for text in texts:
        a, b = tokens_of(text, a_library, b_library)
        at = {}
        for side, tokens in enumerate((a, b)):
            end = 0
            for i, t in tokens:
                at.setdefault(side, []).append((end, end + len(t), i))
                end += len(t)
        spans_a, spans_b = at.get(0, []), at.get(1, [])
        links.append([(x[2], y[2]) for x in spans_a for y in spans_b if x[0] < y[1] and y[0] < x[1]])
        cuts = sorted({x[1] for x in spans_a} & {y[1] for y in spans_b})
        told = [",".join(str(i) for _, e, i in spans_a if lo < e <= hi) + "|" + ",".join(str(i) for _, e, i in spans_b if lo < e <= hi)
                for lo, hi in zip([0, *cuts], cuts, strict=False)]
        groups.append(told)
        sizes.append((len(a), len(b)))
    counts, best = Counter(p for found in links for p in found), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*sizes[i], len(groups[i]), len(found), sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found),
             hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if groups[i] else "") for i, found in enumerate(links)]


def rows_of(df):
    return [tuple(r)[1:] for r in sorted(df.collect(), key=lambda r: r.doc_id)]


@pytest.mark.parametrize("part_chars", [1, 1 << 22])
def test_alignment_equals_brute_force(spark, part_chars):
    texts = [None, *odd_texts()[:80], "a▁b", "  two  blanks ", "<s> </s> <unk>", "\0 nul", "same text", "same text", "ends with blank "]
    assert rows_of(align_tokens(docs(spark, enumerate(texts)).repartition(3), part_chars=part_chars, spans=5)) == expected(texts)


def test_repeated_rows_and_empty_table(spark):
    texts = ["one two", "one two", "", None]
    found = align_tokens(docs(spark, [(4, t) for t in texts]))
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted(expected(texts))
    assert align_tokens(docs(spark, [])).count() == 0


def test_counts_go_back_to_their_runs():
    pair = {(b, a): b << 32 | a for b in range(3) for a in range(3)}
    runs = [[(pair[0, 1], 2), (pair[0, 2], 3), (pair[2, 0], 1)], [(pair[0, 1], 1), (pair[1, 1], 5)], []]
    told = defaultdict(list)
    for number, total, best in count_pairs([iter(r) for r in runs]):
        told[number].append((total, best))
    assert told == {0: [(3, True), (3, True), (1, True)], 1: [(3, True), (5, True)]}


def test_document_job(spark, sf001_dir):
    texts = [r.text for r in spark.read.parquet(os.path.join(sf001_dir, "documents.parquet")).orderBy("doc_id").collect()]
    keep = [i for i, t in enumerate(texts) if len(t or "") < 3000]  # plain Python takes too long for the others
    got = rows_of(align_documents(spark, sf001_dir))
    want = expected([texts[i] for i in keep])
    assert [(*got[i][:4], got[i][6]) for i in keep] == [(*w[:4], w[6]) for w in want]
