"""The corpus operators on small rows, against plain restatements of what they return. All texts are made up for the tests."""

import os
import re
import time
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerloom.llm import (cross_entropy, decontamination, hashes, mixture, ngram_join, personal_data, quality_ledger, shards, token_counts, toxicity,
                            warc_derivatives)
from ledgerloom.llm.components import components
from ledgerloom.llm.waterfill import water_fill

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
TEXTS = [None, "", " \n\t ", "one", "one two three", "One two THREE", "a b c d e f g h", "a b c d e f g h", "a b c\na b c\n\na b c", "É é É é", "x y z", LONG, LONG + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, x, None if i % 5 == 0 else f"s{i % 3}", i) for i, x in enumerate(TEXTS)], "doc_id long, text string, source string, size int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_quality_measures(docs, empty):
    got = {r.doc_id: r for r in quality_ledger.ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = {x: 0 for x in runs}
        for x in runs:
            counts[x] += 1
        hit = {k + j for k, x in enumerate(runs) if counts[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)))
    assert quality_ledger.keep_good(docs).columns == docs.columns
    assert quality_ledger.keep_good(docs).count() == 2 and quality_ledger.ledger(empty).count() == 0


def test_ablation_counts_what_one_rule_rejects_alone(spark):
    rows = spark.createDataFrame([(1,), (1,), (3,), (0,), (4,)], "failed long")
    got = {r.rule: (r.n_failed, r.n_only) for r in quality_ledger.ablation(rows, quality_ledger.BASE).collect()}
    assert got == {"few_words": (3, 2), "repeated_phrases": (1, 0)}


def test_token_counts_equal_the_encoder(spark, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = [" a", "a ", "a  b", "a \n b", "\n\na", "▁a▁", "<s> x</s>", "​\U0001F600", " ", "  ", "\n", "a\x00b\tc"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, x) for i, x in enumerate(odd)], "doc_id long, text string"))
    for r in token_counts.count_tokens(rows, path).collect():
        assert r.n_tokens == len(encoder.encode(r.text or "")), repr(r.text)[:40]
    assert token_counts.count_tokens(empty, path).count() == 0


def test_shards_are_level_and_keep_copies_together(spark, empty):
    rng = np.random.default_rng(1)
    rows = [(i, "copy " * 400 if i % 3 == 0 and i < 90 else "x" * int(rng.integers(0, 900))) for i in range(3000)] + [(3000, None), (3000, None)]
    got = shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    assert len(got) == len(rows)
    sizes = (got.text.fillna("").str.len() + 1).groupby(got.shard).sum()
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert (got.groupby(got.text.fillna("")).shard.nunique() == 1).all()
    assert all(sorted(x) == list(range(len(x))) for _, x in got.groupby("shard").slot)
    assert shards.shard_documents(empty, 4).count() == 0


def test_passages_are_found_where_they_stand(spark, empty):
    item = "Alpha beta, gamma delta; epsilon zeta eta theta iota kappa lambda."
    rows = [(0, "Start! " + item.upper() + " end"), (1, "alpha beta gamma delta"), (2, None), (3, "é short-item É"), (4, "")]
    bench = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "?!"), (1, item), (None, "start")], "item_id int, text string")
    got = {r.doc_id: r.found for r in decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert (got[0].n_words, got[0].n_hit, got[0]["items"]) == (13, 12, ["1"])
    assert rows[0][1][got[0].starts[0]:got[0].ends[0]] == "Start! " + item.upper()[:-1]
    assert (got[3].n_hit, got[3]["items"]) == (2, ["2"]) and [got[i].n_hit for i in (1, 2, 4)] == [0, 0, 0]
    assert decontamination.keep_clean(empty, bench).count() == 0


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    bench = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[100:130])), (3, "short item")], "item_id int, text string")
    rows = [(i, f"before {' '.join(words[i:i + 10 + i % 3])} after") for i in range(0, 388, 7)] + [(900, " ".join(words[90:150]) + " Short item"), (901, None), (902, "w1 w2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = decontamination.find_passages(docs, bench).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 300)
    assert len(decontamination.in_parts([("1", " ".join(words))], 10)) > 3
    assert decontamination.find_passages(docs, bench).orderBy("doc_id").collect() == whole
    assert (whole[-3].found.n_hit, whole[-3].found["items"]) == (62, ["1", "2", "3"]) and all(r.found.n_hit >= 10 for r in whole[:-2])


def grams(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_join_finds_every_link(spark, docs, empty):
    rng = np.random.default_rng(7)
    texts = list(TEXTS)
    for size in (6, 9, 14, 30, 80, 200):
        base = [f"v{x}" for x in rng.integers(0, 5000, size)]
        for edits in range(12):
            own = list(base)
            for at in rng.integers(0, size, edits // 3):
                own[at] = f"e{rng.integers(0, 9)}"
            texts.append(" ".join(own[: size - edits % 3]))
    got = {r.doc_id: r for r in ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [grams(x, 4) for x in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    low = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    for i in range(len(texts)):
        assert (got[i].n_shingles, got[i].component_id, got[i].n_links) == (len(sets[i]), low[i], sum(i in x for x in links)), i
    assert ngram_join.similar_documents(empty).count() == 0


def test_large_blocks_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 7)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(40)]
    got = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [grams(x, 4) for x in texts]
    n_links = [sum(100 * len(a & b) >= 85 * len(a | b) for b in sets) - 1 for a in sets]
    assert {r.component_id for r in got} == {0} and {r.doc_id: r.n_links for r in got} == dict(enumerate(n_links))


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 102), (100, 102), (7, 7), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_components_with_a_star_and_loose_links(spark):
    rng = np.random.default_rng(3)
    links = [(5, int(x)) for x in rng.permutation(np.arange(1000, 6000))] + [tuple(map(int, x)) for x in rng.integers(10_000, 16_000, (2500, 2))]
    low = {x: x for link in links for x in link}

    def root(x):
        while low[x] != x:
            x = low[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        low[b] = a
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    alone = {a for a, b in links if a == b} - {x for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.component for r in got} == {x: root(x) for x in low if x not in alone}


def test_water_fill():
    assert np.allclose(water_fill(90, [3, 1, 2], [20, 100, 100]), [20, 70 / 3, 140 / 3])
    assert np.allclose(water_fill(900, [3, 1, 2], [20, 100, 0]), [20, 100, 0])


def test_mix_meets_targets(spark, docs, empty):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.col("id") % 7 % 4)).alias("source"), (F.col("id") * 37 % 400).alias("size"))
    got = mixture.mix(rows).toPandas()
    sums = got.assign(taken=got["size"] * got.repeats, source=got.source.fillna("~")).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(sums.taken - sums.target) < 5).all() and (sums.target <= 2 * sums["size"] + 1e-6).all() and got.repeats.max() <= 2
    again = mixture.mix(rows.repartition(5)).toPandas()
    assert got.set_index("doc_id").repeats.sort_index().equals(again.set_index("doc_id").repeats.sort_index())
    assert set(mixture.repeat_documents(docs).columns) == set(docs.columns) and mixture.repeat_documents(empty).count() == 0


def test_scores_tell_target_from_background(spark, empty):
    rows = [(i, f"the cat sat on mat {i % 9} and slept" if i % 2 else f"buy cheap pills now {i % 9} click here", i % 2 == 1 and i % 3 > 0) for i in range(120)] + [(500, None, None)]
    got = cross_entropy.score_documents(spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")).toPandas().set_index("doc_id")
    held = [i for i in range(120) if i % 3 == 0]
    assert max(got.score[i] for i in held if i % 2) < min(got.score[i] for i in held if not i % 2) and np.isnan(got.score[500])
    assert cross_entropy.score_documents(empty.withColumn("is_target", F.lit(True))).count() == 0


def test_scores_count_every_word_and_pair(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "CHUNK_BYTES", 100_000)
    rng = np.random.default_rng(3)
    texts = [[f"r{i}x{k}" if k % 2 else f"c{rng.integers(0, 50)}" for k in range(int(rng.integers(1, 2000)))] for i in range(90)]
    rows = [(i, " ".join(x), i % 3 == 0) for i, x in enumerate(texts)]
    got = {r.doc_id: r for r in cross_entropy.score_documents(spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")).collect()}
    vocabulary = len({w for x in texts for w in x})
    assert vocabulary > 1 << 15 and len(got) == len(texts)
    for name, part in (("target_loss", texts[::3]), ("background_loss", texts)):
        words, pairs = Counter(w for x in part for w in x), Counter(p for x in part for p in zip(x, x[1:]))
        for i, x in enumerate(texts):
            # Without the text itself.
            inside = name == "background_loss" or i % 3 == 0
            own_words, own_pairs = (Counter(x), Counter(zip(x, x[1:]))) if inside else (Counter(), Counter())
            after = [0, *((pairs[a, b] - own_pairs[a, b]) / max(1, words[a] - own_words[a]) for a, b in zip(x, x[1:]))]
            loss = -np.mean([np.log(0.5 * p + 0.5 * (words[w] - own_words[w] + 1) / (words.total() - own_words.total() + vocabulary)) for p, w in zip(after, x)])
            assert np.isclose(got[i][name], loss), (i, name)


def test_counting_and_scoring_need_little_memory(monkeypatch):
    monkeypatch.setattr(hashes, "SLICE_BYTES", 1 << 16)
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 100_000, 2000))) for _ in range(300)]
    rows = pa.table({"doc_id": range(300), "text": texts, "is_target": [i % 3 == 0 for i in range(300)], "chunk": [0] * 300})

    def measured(step, *args):
        tracemalloc.start()
        try:
            return step(*args), tracemalloc.get_traced_memory()[1] / sum(map(len, texts))
        finally:
            tracemalloc.stop()

    counts, counting = measured(cross_entropy.count_chunk, rows, 3)
    scores, scoring = measured(cross_entropy.score_chunk, rows, pa.concat_tables([cross_entropy.add_chunks(counts.slice(i, 1)) for i in range(3)]))
    assert len(scores) == 300 and counting < 12 and scoring < 10, (counting, scoring)


def test_toxicity_on_held_out_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = toxicity.toxic_documents(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert all(zlib.crc32(str(i).encode()) % 4 == 2 for i in got.doc_id)
    assert got.predicted[got.toxic == 1].mean() > 0.75 and got.predicted[got.toxic == 0].mean() < 0.05


def test_workers_keep_the_toxicity_dictionaries_between_tasks(spark):
    shared = spark.sparkContext.broadcast(toxicity.Distance([b" calm "], [b" vile "]))

    def look(batches):
        for _ in batches:
            built = "by" in vars(shared.value)
            yield pa.RecordBatch.from_pylist([{"worker": os.getpid(), "built": built, "pairs": sorted(shared.value.pairs("Vile, calm"))}])

    got = spark.range(0, 40, 1, 40).mapInArrow(look, "worker long, built boolean, pairs array<long>").collect()
    assert len(got) == 40 and sum(not r.built for r in got) == len({r.worker for r in got}) < 40
    assert len({tuple(r.pairs) for r in got}) == 1


def test_labelled_texts_are_read_once_for_both_dictionaries(spark):
    texts = [("calm sea", 0), ("calm sky", 0), ("sky sea calm", 0)] * 4 + [("vile calm", 1)] * 30
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    rows = spark.createDataFrame(texts, "text string, toxic int").withColumn("text", counted("text"))
    assert toxicity.labelled_windows(rows) == ([b" sky ", b" sea ", b" calm "], [b" vile "])
    assert read.value == len(texts)


def test_keys_of_near_copies_are_shuffled_once(spark):
    chains = ngram_join.chained_sets(spark.createDataFrame([(5, 1), (3, 1), (4, 1), (3, 2), (9, 2), (7, 3), (7, 3)], "set_id long, key long"))
    assert sorted(map(tuple, chains.collect())) == [(4, 3), (5, 3), (9, 3)]
    assert chains._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert chains._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_personal_data(spark, empty):
    # Made-up identifiers; the card number is a public test number.
    rows = [(0, "mail a.b@c.example.com, 1.2.3.4 and 1.2.3.999"), (1, "card 4111 1111-1111 1111 or 4111111111111112"), (2, "+1 (555) 010-0199"), (3, None), (4, "7" * 50_000)]
    rows += [(10 + i, f"phone +1 555 010 {1000 + i}") for i in range(30)] + [(99, "phone 555-010-7777")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(x) for x in got[0].base] == [(0, 5, 22), (1, 24, 31)]
    assert [tuple(x) for x in got[1].base] == [(2, 5, 24)] and [tuple(x) for x in got[2].base] == [(3, 0, 17)] and got[3].base == got[4].base == []
    assert got[99].base == [] and [tuple(x) for x in got[99].found] == [(3, 6, 18)]
    assert personal_data.find_personal_data(empty).count() == 0


def test_personal_data_counts_every_kind(spark, tmp_path):
    # Made-up identifiers; the card number is a public test number.
    rows = [(0, "a@b.example c@d.example and 1.2.3.4"), (1, "4111 1111 1111 1111"), (2, "+1 555 010 0199 or 1.2.3.4, +1 555 010 0198"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = personal_data.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(2, 1, 0, 0), (0, 0, 1, 0), (0, 1, 0, 2), (0, 0, 0, 0)]


def test_numbers_in_groups_follow_trusted_cues(spark):
    # Made-up numbers.
    spaced = ["555 010 7777", "(555) 010-7777", "5550 1077 7712 3456", "555.010 7777", "(555)010 7777"]
    rows = [(i, f"phone +1 555 010 {1000 + i}") for i in range(30)] + [(100 + i, f"my phone {x}, or 12 others") for i, x in enumerate(spaced)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, x in enumerate(spaced):
        assert got[100 + i].base == [] and [tuple(y) for y in got[100 + i].found] == [(3, 9, 9 + len(x))], x
    assert personal_data.candidates("in 12 34567abc and 1 2 3 or " + "1 " * 20_000, []) == [(6, 14)]


def test_derived_records_name_their_source(spark):
    page = "<html lang=en><head><title>A &amp; B</title></head><body><script>x('</p>')</script><p>One<br>two<a href='/n'>link</a><!-- no --></body>"
    rows = [("<urn:1>", "http://h.example/a", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK", page), (None, None, None, None, None)]
    got = warc_derivatives.derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http_headers string, payload string")).collect()
    text = next(r for r in got if r.warc_type == "conversion" and r.refers_to)
    about = next(r for r in got if r.warc_type == "metadata" and r.refers_to)
    assert len(got) == 4 and text.block == "One\ntwolink" and "WARC-Refers-To: <urn:1>\r\n" in text.headers
    assert "title: A & B" in about.block and "outlink: http://h.example/n " in about.block and about.payload_digest == text.payload_digest


def test_source_headers_and_digests_are_kept(spark):
    # Made-up digests.
    given = "WARC/1.1\r\nWARC-Type: response\r\nWARC-IP-Address:  192.0.2.1\r\nWARC-Payload-Digest: sha1:FROMHEADER\r\nWARC-Block-Digest: sha1:BLOCK"
    rows = [("<urn:1>", "<p>a</p>", given, "sha256:GIVEN"), ("<urn:2>", "<p>a</p>", given, None), ("<urn:3>", "<p>a</p>", None, None)]
    docs = spark.createDataFrame(rows, "record_id string, payload string, warc_headers string, payload_digest string")
    got = warc_derivatives.derivatives(docs.selectExpr("*", "'http://h.example/' target_uri", "'2025-01-01T00:00:00Z' warc_date", "'' http_headers")).collect()
    assert {r.refers_to: r.payload_digest for r in got} == {"<urn:1>": "sha256:GIVEN", "<urn:2>": "sha1:FROMHEADER", "<urn:3>": warc_derivatives.digest(b"<p>a</p>")}
    for r in got:
        assert f"WARC-Source-Payload-Digest: {r.payload_digest}\r\n" in r.headers and r.headers.count("WARC-Type:") == 1
        assert ("WARC-IP-Address:  192.0.2.1\r\n" in r.headers) == (r.refers_to != "<urn:3>")
        assert ("warc-header: WARC-Block-Digest: sha1:BLOCK\r\n" in r.block) == (r.refers_to != "<urn:3>" and r.warc_type == "metadata")


def test_shards_stay_level_at_any_number():
    rng = np.random.default_rng(1)
    for n_shards in (16, 700, 20_000):
        sizes = rng.gamma(4, 1000, max(shards.PARTITIONS, shards.PER_SHARD * n_shards))
        got = shards.cut(sizes, n_shards)
        filled = np.bincount(got, sizes, n_shards)
        assert (np.diff(got) >= 0).mean() > 0.999 and filled.max() < 1.05 * filled.mean() and filled.min() > 0.95 * filled.mean()


def test_clashing_columns_are_replaced(spark, docs):
    named = docs.withColumns({x: F.lit("old") for x in ("shard", "slot", "target", "repeats", "_part")})
    got = shards.shard_documents(named, 4)
    assert got.columns == [c for c in named.columns if c not in ("shard", "slot")] + ["shard", "slot"] and got.where("shard >= 0").count() == docs.count()
    assert mixture.mix(named.where("size > 0")).where("target > 0").count() > 0


def test_one_row_of_each_class_stays_without_good_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, long), (None, long + " more"), (None, "other text of its own words"), (2, "other text of its own words"), (None, None)]
    got = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.columns == ["doc_id", "text"] and sorted((r.text or "")[:5] for r in got.collect()) == ["", "other", "w0 w1"]


def test_labels_at_random_say_nothing_about_a_text(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(f"w{x}" for x in rng.zipf(1.5, 80) if x < 5000), bool(rng.integers(0, 2))) for i in range(600)]
    got = cross_entropy.score_documents(spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")).toPandas().set_index("doc_id").score
    ranks, chosen = got.rank(), [i for i, _, x in rows if x]
    auc = (ranks[chosen].sum() - len(chosen) * (len(chosen) + 1) / 2) / (len(chosen) * (len(rows) - len(chosen)))
    assert abs(auc - 0.5) < 0.1


def test_nothing_is_toxic_without_labels(spark, docs):
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, labelled).collect()} == {0.0}


@pytest.mark.parametrize("piece", ["<a ", "<title>", "<html ", "<script ", "<div ", "<!-- ", "<a href='", "<head "])
def test_broken_markup_is_read_once(piece):
    began = time.perf_counter()
    warc_derivatives.derive("<urn:1>", "http://h.example/", None, None, "<p>text</p>" + piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - began < 1
