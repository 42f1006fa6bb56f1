"""Operators on documents, against plain computations over small rows and the sample tables."""

import re

import numpy as np
import pytest
import xxhash

from wakelog.llm import common, decontamination, mixing, quality, secrets, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, `Score` int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up: null, empty, repeated and long rows, and a column that results also use."""
    return spark.createDataFrame([
        (1, "the cat Sat on the mat", "a", 1), (1, "the cat Sat on the mat", "a", 1), (2, None, None, None),
        (None, "the cat sat on the mat", "b", 2), (3, "", "a", 3), (4, "É a b c d e f " * 3000, "b", 4),
        (5, " \t\n", None, 5)], SCHEMA)


def groups_by_force(rows, max_bits):
    prints = np.array([simhash.fingerprint(t) for _, t in rows], dtype=np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    ids = np.array([10 ** 12 if i is None else i for i, _ in rows])
    while True:
        lower = np.where(near, ids[None, :], 10 ** 12).min(axis=1)
        if (lower == ids).all():
            return ids.tolist()
        ids = lower


def test_near_duplicate_groups_equal_all_pairs(spark, sf001, odd_docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    for docs in (table, odd_docs.select("doc_id", "text")):
        rows = [tuple(r) for r in docs.collect()]
        want = sorted((i or -1, c) for (i, _), c in zip(rows, groups_by_force(rows, 3)))
        got = simhash.near_duplicates(docs).collect()
        assert sorted((r.doc_id or -1, r.component_id) for r in got) == want


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d É")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert simhash.fingerprint("A b\tC  d É") & (1 << 64) - 1 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_large_group_of_near_copies_is_cut_into_cells_without_losing_links(spark):
    draw = np.random.default_rng(1)
    prints = np.unique([int(draw.integers(1 << 62)) & ~0xFFF for _ in range(3)] + [1 << k | 1 << j for k in range(50) for j in range(50)])
    cells = np.zeros(len(prints), dtype=np.int64)
    root = simhash.linked_in_cells(cells, prints.astype(np.uint64), 3)
    group = np.bitwise_count(prints.astype(np.uint64)) <= 2
    assert len(set(root[group])) == 1


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    # Documents 2, 3 and 5 have no words; the one without an id is a copy of document 1.
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "4"]
    assert simhash.keep_one_per_group(odd_docs.limit(0)).count() == 0


def test_groups_that_share_an_id_keep_one_document_each(spark):
    # Made up: two unrelated texts with one id, each with a copy, and copies without an id.
    one, two, three = ("red boats sail far", "the harbour is closed today", "no wind before noon")
    rows = [(1, one), (1, two), (2, one), (3, two), (None, three), (None, three), (None, one)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, two), (None, three)], key=str)


def contamination_by_force(text, items):
    words, hit, found = WORD.findall(ascii_lower(text)), set(), set()
    for item_id, item in items:
        parts = WORD.findall(ascii_lower(item))
        n = min(13, len(parts))
        for k in range(len(parts) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == parts[k:k + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_every_shared_passage_is_hit(spark, odd_docs):
    passage = " ".join(f"w{k}" for k in range(40))
    items = [(7, "The CAT"), (8, passage), (10, ""), (11, None), (12, "sat on the mat " * 5), (13, "x " + passage)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([
        (20, "y " * 50 + " ".join(passage.split()[5:18]) + " z" * 99), (21, " ".join(passage.split()[5:17])),
        (22, (passage + " and ") * 30), (23, passage.upper())], "doc_id long, text string"))
    got = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == docs.count()
    for r in got:
        if len(r.text or "") < 9000:
            assert (r.n_words, r.n_hit, r.item_ids) == contamination_by_force(r.text, items), r.text
            assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
    clean = decontamination.drop_contaminated(odd_docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(str(r.doc_id) for r in clean.collect()) == ["2", "3", "4", "5"]


# Made-up credentials, here and below.
SECRET_TEXTS = [
    "é token=secret: abcdefgh password: token: abcdef PassWord = \"éx\" 🚢 api_key:'abc123='",
    "x AKIA" + "A1" * 8 + " " + "ab12" * 6 + "f! zZ9" + "kQ7" * 9 + " end", "AKIA12 token=abc", "", None]


def base_spans(text):
    text, found = text or "", []
    assign = re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for rank, (kind, pattern, least) in enumerate((("assign", assign, 6), ("access", re.compile("(AKIA[A-Z0-9]+)"), 20),
                                                   ("hex", re.compile("([0-9a-f]+)"), 24))):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if len(m[1]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_secret_places_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate(SECRET_TEXTS)], "doc_id long, text string, source string")
    for r in secrets.find_secrets(docs).collect():
        assert [(s.kind, s.start, s.stop) for s in r.secrets if s.kind != "owned"] == base_spans(r.text)
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[1] == "x [credential] [credential]! [credential] end"
    assert clean[2] == SECRET_TEXTS[2] and clean[3] == "" and clean[4] is None


def test_long_tokens_are_found_wherever_their_digits_stand(spark):
    # Made-up tokens whose last kind of character comes late, and one that lacks a kind.
    tokens = ["aB" * 40 + "7", "A7" * 5000 + "b", "b-7_" * 30 + "A", "aB_-" * 30]
    docs = spark.createDataFrame([(k, f"see {t} there", "a") for k, t in enumerate(tokens)], "doc_id long, text string, source string")
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found == {**{k: [("owned", 4, 4 + len(t))] for k, t in enumerate(tokens[:3])}, 3: []}


def test_widely_copied_secrets_are_examples(spark):
    rows = [(k, "password=hunter22", f"owner{k}") for k in range(9)] + [(99, "password=mine4567", "owner1")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.secrets[0].live for r in found.collect()} == {**{k: False for k in range(9)}, 99: True}


def test_mix_meets_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixing.mixed_sizes(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    by_source = rows.groupby("source").agg({"target": "first", "source_size": "first", "taken": "sum"})
    assert by_source["target"].sum() == pytest.approx(rows["size"].sum())
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.03).all()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    again = mixing.mixed_sizes(docs.repartition(7)).toPandas()
    assert sorted(map(tuple, again[["doc_id", "taken"]].values)) == sorted(map(tuple, rows[["doc_id", "taken"]].values))


def test_full_sources_leave_their_share_to_others(spark):
    sizes = spark.createDataFrame([("a", 1), ("b", 10), ("c", 89), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": pytest.approx(3), "b": pytest.approx(30), "c": pytest.approx(67), None: 0}


def test_mix_of_odd_rows(odd_docs):
    assert mixing.mixed_sizes(odd_docs).count() == odd_docs.count()
    assert mixing.mixed_documents(odd_docs).columns == [*odd_docs.columns, "copy"]
    assert mixing.mixed_documents(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("module, query, label, least", [
    (toxicity, "documents_toxicity", "toxic", 0.95), (quality, "documents_quality", "quality", 0.95)])
def test_held_out_accuracy(spark, sf001, module, query, label, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where(f"{label} is not null")
    rows = getattr(module, query)(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= least
    assert all(0 <= r.score <= 1 for r in rows)


def test_models_point_at_sentences_and_take_odd_rows(odd_docs):
    scorer = toxicity.SentenceScorer({"awful": 14.0})
    text = "All is well. You awful thing! Bye."
    score, found = scorer.score(text)
    assert score > 0.9 and [text[a:b].strip() for a, b, _ in found] == ["You awful thing!"]
    assert toxicity.drop_toxic(odd_docs, {"cat": 14.0}).count() == 4
    assert toxicity.train(odd_docs.selectExpr("text", "1 as label")) == {}


def test_texts_to_learn_equal_a_sample_of_all_labelled_texts(spark):
    # Made-up texts: repeated ones, a null, a repeated id, labels that are missing or unknown.
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None), (5, "c"), (5, "d"), (6, "e"), (7, "f")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 1), (5, 0), (6, None)], "doc_id long, label int")
    for most in (1, 2, 10):
        want = common.labelled_sample(docs.join(labels, "doc_id"), most)
        got = common.texts_to_learn(docs, labels, most)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_quality_limit_follows_the_shares_of_all_labelled_documents(spark, scratch, monkeypatch):
    # Made-up texts: a tenth is labelled bad, and good ones may have as many numbers as bad ones.
    draw = np.random.default_rng(3)
    rows = []
    for k in range(1500):
        bad = k % 10 == 0
        numbers = draw.uniform(0.5 if bad else 0.0, 1.0, 1) > draw.uniform(size=200)
        rows.append((k, " ".join(f"{v:05d}" if n else "".join(chr(97 + int(d)) for d in f"{v:05d}")
                                 for v, n in zip(draw.integers(0, 99999, 200), numbers)), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    table.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(quality, "MAX_PER_CLASS", 100)
    found = quality.documents_quality(spark, scratch).toPandas()
    assert 0.04 < (found["predicted"] == 0).mean() < 0.2


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_PER_CLASS", 20)
    draw = np.random.default_rng(6)
    seen, label = draw.uniform(size=(700, 23)), (np.arange(700) % 10 > 0).astype(int)
    seen[:, 2] += label
    rows = [(k, int(label[k]), seen[k].tolist()) for k in range(700)]
    model = quality.train(spark.createDataFrame(rows, "doc_id long, label int, seen array<double>"))
    assert np.allclose(model[0], quality.expand(seen).mean(axis=0))
    ranks = np.sort(quality.strengths(seen, model))
    assert np.isclose(model[3], ranks[69:71].mean())
    assert ((quality.strengths(seen, model) > model[3]) == label).mean() > 0.95


def test_quality_sees_the_last_words_of_a_text():
    # Made up: a text that ends in junk.
    words = [f"word{chr(97 + k % 26)}" for k in range(400)]
    clean, junk = (quality.features(" ".join(words + end)) for end in (words[:99], ["|#|"] * 99))
    assert np.abs(clean - junk)[:20].max() > 0.05


def test_clean_texts_of_any_length_are_not_toxic():
    scorer = toxicity.SentenceScorer({"awful": 14.0})
    text = "All is well at 12.5 knots.\n" * 100_000
    assert scorer.score(text) == (0.0, [])
    assert scorer.score(text + "You awful thing!")[0] > 0.9


def test_mix_meets_targets_despite_very_long_documents(spark):
    # Made up: twelve sources of short texts, each with one text of over a quarter of its words.
    rows = [(100 * s + k, "w " * (20_000 if k == 0 else 490 + k % 20), f"s{s:02d}") for s in range(12) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    sizes = mixing.mixed_sizes(docs).toPandas()
    by_source = sizes.groupby(sizes["doc_id"] // 100).agg({"target": "first", "taken": "sum"})
    assert (abs(by_source["taken"] - by_source["target"]) < 500).all()
    mixed = mixing.mixed_documents(docs).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    times = (sizes["taken"] // sizes["size"]).set_axis(sizes["doc_id"])
    assert mixed.to_dict() == times[times > 0].to_dict()


def test_names_used_inside_may_be_columns(spark):
    names = ["text_key", "matches", "bad_key", "row", "gram", "hash", "n_hit", "found", "own_text_key", "found_text_key", "kept_key",
             "row_key", "rank", "print", "root", "source"]
    docs = spark.createDataFrame([(1, " ".join("abcdefghijklmnop"), *names)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(1, " ".join("abcdefghijklmno")), (2, "p")], "item_id long, text string")
    found = decontamination.find_contamination(docs, items).first()
    assert (found.text_key, found.matches, found.n_hit, found.item_ids) == ("text_key", "matches", 16, ["1", "2"])
    assert decontamination.drop_contaminated(docs, items.limit(0)).first() == docs.first()
    assert decontamination.drop_contaminated(docs, items).count() == 0
    for same in (secrets.redact_secrets(docs), simhash.keep_one_per_group(docs), secrets.find_secrets(docs).drop("secrets")):
        assert same.first() == docs.first()
