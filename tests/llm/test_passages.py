"""Removal of repeated passages against a search over all windows in plain Python."""

import re

import numpy as np

from wakelog.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = WORD.findall(text or "")
        removed = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                removed[at:at + 20] = [True] * 20
            seen.add(window)
        out.append((str(key), len(words), sum(removed), " ".join(w for w, r in zip(words, removed) if not r)))
    return sorted(out)


def result(docs):
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs).collect())


def test_removal_equals_search_over_all_windows(spark, sf0001, odd):
    for where in (sf0001, odd):
        docs = spark.read.parquet(f"{where}/documents.parquet").select("doc_id", "text").distinct()
        assert result(docs) == expected([tuple(r) for r in docs.collect()])


def odd_texts():
    """Made up: texts around the window's length, repeats within a text, shared passages at any place."""
    draw = np.random.default_rng(5)
    words = ["a", "b", "É", "x\x1cy", " ", "long" * 20]
    shared = [" ".join(draw.choice(words, 24)) for _ in range(3)]
    texts = [None, "", " \t\n", "a " * 19, "a " * 20, "a " * 21, "a b " * 400, "w" * 3_000_000]
    texts += ["\n".join(draw.choice([*shared, *words], 30)) for _ in range(60)]
    return list(enumerate(texts)) + [(None, shared[0] + " end")]


def test_odd_texts(spark):
    rows = odd_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").repartition(3)
    assert result(docs) == expected(rows)
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_windows_of_frequent_phrases_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 3)
    rows = odd_texts()
    assert result(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_equal_rows_count_as_one_document(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert [r[:3] for r in result(docs)] == [("1", 30, 0), ("1", 30, 0), ("2", 30, 30)]


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    text = "ab c\tab  É ab\n c ab".encode()
    whole = passages.word_hashes(text)
    assert whole[0] == whole[2] == whole[4] == whole[6] and whole[1] == whole[5] and len(set(whole.tolist())) == 3
    monkeypatch.setattr(passages, "BLOCK", 3)
    assert passages.word_hashes(text).tolist() == whole.tolist()
