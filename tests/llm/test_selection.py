"""Phrases, resampling and neighbours on small rows, against plain restatements of what they return. All texts are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import mixture, neighbours, phrases, resampling, token_counts
from ledgerloom.llm.bytewords import crc_states, joined_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Zipf-like words with planted phrases, in three languages and one without a name."""
    rng = np.random.default_rng(5)
    planted = ["hot air balloon", "New York City", "été À la carte", "once upon a time there was", "x  y\tz"]
    rows = [(None, None), ("en", ""), ("en", " .,; "), ("fr", None), ("en", "w" * 300_000 + " end"), ("xx", "a a a a a a a a a a a a")]
    for i in range(900):
        words = [f"w{int(x)}" for x in rng.zipf(1.3, 60) if x < 400]
        for _ in range(2):
            words.insert(int(rng.integers(0, len(words))), planted[int(rng.integers(0, 5))] + rng.choice(["", ".", ",", "\n"]))
        rows.append((("en", "fr", None)[i % 3 if i < 600 else 0], " ".join(words)))
    return rows + rows[-40:]


def strongest(rows, top, least):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    for lang, own in counts.items():
        n = sum(f for x, f in own.items() if len(x) == 1)
        frequent = {x: f for x, f in own.items() if len(x) > 1 and f >= least}
        inside = {x[i:i + m] for x, f in frequent.items() for m in range(2, len(x)) for i in range(len(x) - m + 1) if own[x[i:i + m]] == f}
        scores = []
        for x, a in frequent.items():
            if x not in inside:
                score, _, left, right = min((1000 * a * n // (own[x[:i]] * own[x[i:]]), i, own[x[:i]], own[x[i:]]) for i in range(1, len(x)))
                scores.append((-score, -a, " ".join(x).encode(), left, right))
        yield from ((lang, i, x.decode(), -a, left, right, n, -score) for i, (score, a, x, left, right) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("top,least", [(3, 12), (40, 12), (5000, 9)])
def test_phrases_equal_a_full_count(spark, texts, top, least):
    docs = spark.createDataFrame([(*x, 1, "n") for x in texts], "lang string, text string, n int, phrase string").repartition(3)
    got = phrases.mine_phrases(docs, top, least)
    assert sorted(map(tuple, got.collect())) == sorted(strongest(texts, top, least))


def test_few_words_settle_a_search(spark, monkeypatch):
    rows = [("en", f"p{i % 40} q{i % 40}. " + "the of " * 30) for i in range(800)]
    waves = []
    own = phrases.frontiers
    monkeypatch.setattr(phrases, "frontiers", lambda words, share: waves.append(share) or own(words, share))
    got = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string"), 20, 10)
    assert sorted(map(tuple, got.collect())) == sorted(strongest(rows, 20, 10)) and len(waves) == 1


def test_phrases_of_nothing(spark):
    docs = spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")
    assert phrases.mine_phrases(docs).count() == phrases.mine_phrases(docs.where("false")).count() == 0


def test_crcs_of_two_strings_in_one():
    names = pa.array(["a", "été", "w" * 500, "x" * 65, "12"], pa.large_string())
    one, two = np.repeat(np.arange(5), 5), np.tile(np.arange(5), 5)
    alone = crc_states(names)
    got = joined_crcs(alone[one], alone[two], names, two)
    assert got.tolist() == [zlib.crc32((names[int(a)].as_py() + names[int(b)].as_py()).encode()) for a, b in zip(one, two)]


@pytest.mark.parametrize("head", [(1 << 14, 1 << 16), (5, 3), (0, 0)])
def test_draw_equals_a_plain_one(spark, texts, monkeypatch, head):
    monkeypatch.setattr(resampling, "HEAD_WORDS", head[0])
    monkeypatch.setattr(resampling, "HEAD_PAIRS", head[1])
    rows = [(i, text, "score") for i, (_, text) in enumerate(texts)]
    target = ["hot air balloon w1 w2, W3 été", None, "", "New York City w5 w5"]
    features = lambda text: [zlib.crc32(x.encode()) % 10_000 for w in [WORD.findall(lower(text))] for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    own = {i: features(text) for i, text, _ in rows}
    s, t = Counter(x for f in own.values() for x in f), Counter(x for text in target for x in features(text))
    gain = [math.floor(1000 * math.log((t[i] + 1) * (s.total() + 10_000) / ((s[i] + 1) * (t.total() + 10_000)))) for i in range(10_000)]
    want = {}
    for i, f in own.items():
        weight = sum(gain[x] for x in f) // len(f) if f else 0
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        want[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log(noise))))
    able = sorted((-want[i][2], i) for i, f in own.items() if len(f) >= 39)
    drawn = {i: place for place, (_, i) in enumerate(able[:25 * len(able) // 100], 1)}
    got = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == {i: (*x, drawn.get(i)) for i, x in want.items()}


def test_draw_from_odd_tables(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    long = "one two three " * 10
    docs = spark.createDataFrame([(None, long), (None, long), (1, long), (1, long), (2, None)], "doc_id long, text string")
    got = resampling.resample(docs, target, percent=50).collect()
    assert len(got) == 5 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert resampling.resample(docs.where("false"), target).count() == 0
    assert resampling.resample(docs, target.where("false")).where("rank > 0").count() == 1


def exact(rows, query, k):
    own = {i: v for i, v in rows}
    near = sorted((-float(np.cumsum(np.array(v) * np.array(own[query]))[-1]), i) for i, v in rows if i != query)
    return [(query, place, i, -score) for place, (score, i) in enumerate(near[:k], 1)]


def test_neighbours_among_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0, -1.0] if i % 3 == 0 else rng.normal(size=3).round(1).tolist()) for i in range(300)]
    rows = [(i, v) for i, v in rows if any(v)]
    odd = [(1000, None), (1020, [0.0, 0.0, 0.0]), (1040, [1.0, None, 2.0]), (1060, [1.0, float("nan"), 2.0]), (1080, [float("inf"), 1.0, 1.0]), (1100, []), (1120, [1.0])]
    frame = spark.createDataFrame([(*x, "x") for x in rows + odd], "vec_id long, vector array<double>, leaf string")
    got = neighbours.search(frame, F.col("vec_id") % 20 == 0, k=20)
    assert sorted(map(tuple, got.collect())) == [x for i, _ in rows if i % 20 == 0 for x in exact(rows, i, 20)]
    few = neighbours.search(frame.where("vec_id < 5"), F.col("vec_id") == 0, k=20)
    assert sorted(map(tuple, few.collect())) == exact([x for x in rows if x[0] < 5], 0, 20)
    assert neighbours.search(frame.where("vec_id >= 1000"), F.lit(True)).count() == 0
    assert neighbours.search(frame, F.lit(False)).count() == 0


def test_a_tree_of_many_leaves_reaches_its_recall(spark, monkeypatch):
    for name, value in (("LEAF_ROWS", 40), ("BLOCK_ROWS", 16), ("BLOCK_QUERIES", 7)):
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 12))
    rows = [(i, (centres[i % 60] + rng.normal(size=12) * 0.2).tolist()) for i in range(3000)]
    got = {tuple(r)[::2] for r in neighbours.search(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, k=10).select("query_id", "rank", "vec_id").collect()}
    want = {(q, i) for q in range(0, 3000, 20) for _, _, i, _ in exact(rows, q, 10)}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_a_mix_with_many_documents_around_the_cut_still_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixture, "NEAR_CUT", 4)
    monkeypatch.setattr(mixture, "MOST_NEAR", 5)
    rows = spark.range(6000).selectExpr("id as doc_id", "if(id % 3 = 0, null, concat('s', id % 2)) as source", "id % 7 as size")
    got = mixture.mix(rows).toPandas()
    assert len(got) == 6000 and got["repeats"].between(0, 2).all()
    for _, own in got.groupby("source", dropna=False):
        assert abs((own["repeats"] * own["size"]).sum() - own["target"].iloc[0]) <= 6
    again = mixture.mix(rows.repartition(7)).toPandas()
    assert got.set_index("doc_id")["repeats"].to_dict() == again.set_index("doc_id")["repeats"].to_dict()


def test_the_vocabulary_names_most_frequent_words(spark):
    model = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = token_counts.frequent_words(model)
    assert {"the", "of", "and"} <= set(words) and set(words.values()) == {1}
