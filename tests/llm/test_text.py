"""Text operators against plain Python on small rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm import bpe, near_texts, secrets
from barsmith.llm.fm_index import FmIndex
from barsmith.llm.near_texts import near_duplicate_texts
from barsmith.llm.repeated_text import remove_repeats
from barsmith.llm.secrets import find_secrets, redact_secrets, secret_report
from barsmith.llm.token_files import read_token_files, write_token_files
from barsmith.llm.toxicity import IDENTITY_TERMS, _features, fit, score_toxicity, train_toxicity
from barsmith.sources.tables import work_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, _value int, part int"


def docs(spark, texts):
    """Rows with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", None, 1, 2, 3) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts():
    draw = random.Random(3)
    signs = ["a", "b", "'s", "'ll", "'", " ", "  ", "\n", "\t", "7", "½", "é", "日", "!", "re", "\x85", "<|endoftext|>", "🎉"]
    return ["", " ", "it's 're'll '", "a" * 3000, "\n\n  x  ", "<|endoftext|> x", "Ᲊ new letter",
            *["".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(300)]]


def test_bpe_equals_library(library):
    rules = bpe.default_tokenizer()
    texts = odd_texts()
    for text, ids in zip(texts, bpe.encode(texts, rules), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert bpe.decode(ids, rules) == library.decode(expected, skip_special_tokens=False)


def test_piece_table_starts_anew_when_full():
    rules = bpe.Merges(bpe.default_tokenizer())
    table = bpe.PieceTable(lambda p: bpe.merge_pieces(rules, [x.encode() for x in p]), rules.special, most=50)
    texts = [f"word{i} other{i}" for i in range(200)]
    small = np.concatenate([ids for ids, _ in table(texts, chunk=20)])
    assert small.tolist() == np.concatenate([*bpe.encode(texts, bpe.default_tokenizer())]).tolist()


def test_round_trip_digests(spark, library):
    rows = [(1, None), (1, None), (None, "hello world"), (3, "naïve café")]
    out = bpe.round_trip(docs(spark, rows), keep_ids=True).collect()
    assert len(out) == 4 and all(r.lossless for r in out)
    by_id = {r.doc_id: r for r in out}
    ids = library.encode("naïve café", add_special_tokens=False).ids
    assert by_id[3].token_ids == ids
    assert by_id[3].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert by_id[1].n_tokens == 0
    assert bpe.round_trip(docs(spark, [])).count() == 0


def test_token_files_round_trip(spark, library):
    rows = [(5, "five words are in here"), (-2, None), (9, "x " * 500), (None, "no id"), (7, "")]
    folder = work_folder(spark, "token_file_test")
    write_token_files(docs(spark, rows), folder)
    got = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    start = 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = work_folder(spark, "token_file_test")
    write_token_files(docs(spark, []), empty)
    assert read_token_files(spark, empty).count() == 0
    with pytest.raises(ValueError, match="mounted"):
        write_token_files(docs(spark, rows), "hdfs://store/tokens")


def brute_secrets(text):
    kinds = [(re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
              lambda m: len(m[2]) >= 6), (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in p.finditer(text) if ok(m)]
    return ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_secret_patterns_equal_a_plain_scan(spark):
    # All credentials here are made up for the test.
    texts = [None, "", "🎉 Token = 'abcdefgh' and token=abc, secret=token: abcdefg", "x" * 5000 + " PASSWD:aaaaaaa",
             "password=" + "0a" * 15 + " AKIA" + "Z9" * 8, "AKIAAKIA" + "A1" * 6, "api_key:: zzzzzzz apikey=\"s.e=c-r/e_t\"",
             "secret=ab secret=abcdef" * 3]
    out = {r.doc_id: r for r in secret_report(docs(spark, [*enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        expected = brute_secrets(text or "")
        assert out[i].base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), text
        assert set(expected.split(",")) <= set(out[i].spans.split(","))
        assert out[i].n_assign == expected.count("assign")
    assert secret_report(docs(spark, [])).count() == 0


def test_random_strings_are_told_from_names(spark):
    # Made-up keys and made-up identifiers.
    draw = random.Random(1)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choices(signs, k=40)) for _ in range(60)]
    names = [f"{a}{b}Handler{i}Of{a}Requests{b}" for i, (a, b) in
             enumerate(combinations(["Session", "Window", "Message", "Counter", "Address", "Element", "Feature", "Document",
                                     "Sentence", "Interest", "Different", "Permission"], 2))]
    rows = find_secrets(docs(spark, [*enumerate(keys + names)])).select("doc_id", F.size("secrets").alias("n")).collect()
    found = {r.doc_id for r in rows if r.n}
    assert sum(i in found for i in range(len(keys))) >= 0.85 * len(keys)
    assert sum(i in found for i in range(len(keys), len(keys) + len(names))) <= 0.1 * len(names)


def test_keys_beside_pattern_matches_are_tested(spark):
    # Made-up keys.
    key, digits, access = "q7RtZ2mKx9LpW4vNc8YbH3sDf6GjT1aEu5QoXi0M", "3f9a" * 8, "AKIA" + "C3" * 8
    texts = [f"/{digits}/{key}", f"é {key}/{digits}-{key}", f"{digits}/short-Part1", f"{key}-{access}", f"token={key}/{digits}"]
    found = find_secrets(docs(spark, [*enumerate(texts)]), cutoffs={}).select("doc_id", "secrets").collect()
    spans = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.secrets if s.kind_no == 3] for r in found}
    assert spans == {0: [f"/{key}"], 1: [f"{key}/", f"-{key}"], 2: [], 3: [f"{key}-"], 4: []}


def test_redaction_leaves_the_rest(spark):
    made_up = "é password=abcdefghi, then AKIA" + "B2" * 8 + " end"
    out = {r.doc_id: r.text for r in redact_secrets(docs(spark, [(1, made_up), (2, None), (3, "clean")])).collect()}
    assert out == {1: "é [secret], then [secret] end", 2: None, 3: "clean"}
    assert redact_secrets(docs(spark, [])).columns == docs(spark, []).columns


def brute_repeats(rows, window):
    first, out = {}, {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at:at + window]), i) < i:
                gone |= set(range(at, at + window))
        kept = [w for at, w in enumerate(words) if at not in gone]
        out[i] = (len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


@pytest.mark.parametrize("hot,index_words,window", [(1024, 1 << 20, 13), (3, 200, 13), (1024, 1 << 20, 40)])
def test_repeated_passages_equal_brute_force(spark, hot, index_words, window):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    passages = [draw.choices(words, k=n) for n in (13, 20, 45)]
    passages += [[*passages[2][:k], "other", *passages[2][k:]] for k in (18, 30)]
    rows = [(0, None), (1, ""), (2, "short text"), (3, "| " * 80), (4, "x\x85y\x1cz " * 20), (5, "| " * 30)]
    for i in range(6, 70):
        parts = [draw.choices(words, k=draw.randint(0, 30)) for _ in range(3)]
        rows.append((i, " ".join(sum([*parts[:2], draw.choice(passages), parts[2]], []))))
    rows += [(100, rows[20][1]), (-5, rows[30][1])]
    got = remove_repeats(docs(spark, rows).repartition(5), window, hot_documents=hot, index_words=index_words).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_repeats(rows, window)
    assert remove_repeats(docs(spark, [])).count() == 0


def test_fm_index_counts_patterns():
    draw = np.random.default_rng(2)
    text = np.append(draw.integers(1, 6, 399), 0)
    index = FmIndex(text)
    for size in (1, 2, 5, 13):
        for at in draw.integers(0, 399 - size, 20):
            pattern = text[at:at + size]
            lo, hi = index.starts[pattern[-1:]], index.starts[pattern[-1:] + 1]
            for symbol in pattern[-2::-1] if size > 1 else []:
                lo, hi = index.extend(np.array([symbol]), lo, hi)
            places = [i for i in range(400 - size + 1) if (text[i:i + size] == pattern).all()]
            assert sorted(index.order[lo[0]:hi[0]].tolist()) == places


def test_near_duplicates(spark):
    draw = random.Random(8)
    base = [[f"w{draw.randint(0, 5000)}" for _ in range(200)] for _ in range(12)]
    rows = [(100 * i, " ".join(b)) for i, b in enumerate(base)]
    rows += [(100 * i + 1, " ".join([*b[:90], "changed", *b[91:]])) for i, b in enumerate(base)]  # similarity 0.95
    rows += [(100 * i + 2, " ".join(b[:100] + base[i - 1][:60])) for i, b in enumerate(base)]  # below 0.5
    rows += [(5000 + i, rows[0][1]) for i in range(40)] + [(9001, None), (9002, ""), (9003, " \n"), (9004, "one two"), (9005, "one two")]
    out = {r.doc_id: r for r in near_duplicate_texts(docs(spark, rows), bucket_rows=8).collect()}
    assert len(out) == len(rows)
    for i in range(12):
        assert [out[100 * i + k].class_id for k in range(3)] == [100 * i, 100 * i, 100 * i + 2]
    assert {out[5000 + i].class_id for i in range(40)} == {0} and out[5000].copies == 41
    assert [out[i].kept for i in range(9001, 9006)] == [True, True, True, True, False]
    assert near_duplicate_texts(docs(spark, [])).count() == 0


def test_copies_of_a_large_group_find_each_other(spark):
    draw = random.Random(12)

    def text():
        return [f"w{draw.randint(0, 50000)}" for _ in range(340)]

    base = text()
    rows = [(0, " ".join(base))]
    for i in range(1, 200):  # six changed words each: plain similarity to the first text 0.84
        copy = list(base)
        for part in range(6):
            copy[56 * part + draw.randint(5, 50)] = f"own{i}"
        rows.append((i, " ".join(copy)))
    rows += [(1000 + i, " ".join(text())) for i in range(400)]
    out = near_duplicate_texts(docs(spark, rows)).where("kept").collect()
    assert sorted(r.doc_id for r in out) == [0, *range(1000, 1400)]


def test_samples_estimate_weighted_similarity():
    draw = np.random.default_rng(4)
    ids = np.sort(draw.choice(1 << 47, 400, replace=False)).astype(np.uint64)
    a, b = draw.gamma(2, 1, 400) + 0.1, draw.gamma(2, 1, 400) + 0.1
    signatures = [near_texts.samples(np.zeros(400, np.int64), ids, w, 3000)[:, 0] for w in (a, b)]
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.04


def test_toxicity_learns_insults_not_groups(spark):
    # Sentences are made up; "grommel" stands for an insult.
    draw = random.Random(6)
    calm = ["river", "window", "bread", "garden", "letter", "music", "cloud", "paper"]

    def text(bad, group):
        words = draw.choices(calm, k=12)
        return " ".join([*words, *(["women"] if group else []), *(["Grommel,"] if bad else [])])

    rows = []
    for i in range(600):
        bad = i % 4 == 0
        rows.append((i, text(bad, draw.random() < (0.7 if bad else 0.05)), int(bad)))
    table = docs(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, bad) for i, _, bad in rows] + [(9999, 1), (None, 0), (3, None)], "doc_id bigint, toxic int")
    model = train_toxicity(table, labels, F.col("doc_id") % 5 != 0)
    new = docs(spark, [(1, "you grommel"), (2, "women in a garden"), (3, None), (4, ""), (5, "men in a garden")])
    score = {r.doc_id: r.toxicity for r in score_toxicity(new, model).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4], score[5])
    features = [np.unique(_features(pa.array([t]))[1]) for _, t, _ in rows]
    toxic = np.array([float(bad) for *_, bad in rows])
    texts = pa.array(["women in a garden", "men in a garden"])
    fair, plain = (fit(features, toxic, IDENTITY_TERMS, fairness=f).scores(texts) for f in (10.0, 0.0))
    assert abs(fair[0] - fair[1]) < 0.2 * abs(plain[0] - plain[1])
    assert train_toxicity(table, labels.where("false")).scores(texts).tolist() == [0.5, 0.5]


def test_pieces_that_share_a_hash_stay_apart(library):
    """The letters of a Thue-Morse word and of its complement have equal
    polynomial hashes modulo powers of two."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [word, word.translate(str.maketrans("ab", "ba")), word + " " + word[:9]]
    for text, ids in zip(texts, bpe.encode(texts, bpe.default_tokenizer()), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_templates_with_other_numbers_are_not_repeats(spark):
    """The numbers share 32 bits of a common word hash; the last two texts are
    words of two letters whose order has equal polynomial hashes."""
    tail = " ".join(f"w{i}" for i in range(12))
    word = ["ab"[i.bit_count() % 2] for i in range(2048)]
    texts = [f"194340 {tail}", f"344252 {tail}", " ".join(word[:1024]), " ".join(word[1024:])]
    got = remove_repeats(docs(spark, enumerate(texts))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_repeats([*enumerate(texts)], 13)
