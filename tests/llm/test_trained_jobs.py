"""Trained models on made-up texts, and the source mix."""

import random
import secrets as system_random
from collections import Counter, defaultdict

import plain
import pytest
from gridcast.llm.language_id import identify_languages, train_languages
from gridcast.llm.personal_data import find_personal_data
from gridcast.llm.quality_classifier import score_quality, train_quality, word_vectors
from gridcast.llm.quality_rules import apply_quality_rules, train_rules
from gridcast.llm.secret_scan import randomness
from gridcast.llm.source_mix import mix_sources, source_targets, write_out_mix


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts from two word stocks; every third one is shouted and of low quality."""
    rng = random.Random(2)
    stocks = {"xx": "ka lo mi ter ben os".split(), "yy": "zu pra eli wen ghi un".split()}
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(stocks))
        words = ["".join(rng.choices(stocks[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(15, 80))]
        good = i % 3 > 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), lang, int(good)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    return frame.drop("quality"), frame.select("doc_id", "quality")


def test_languages_of_unseen_texts(labelled, docs):
    texts, _ = labelled
    model = train_languages(texts.where("doc_id % 4 > 0"))
    seen = identify_languages(texts.where("doc_id % 4 = 0"), model).select("document.lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in seen) >= 0.97 * len(seen)
    assert all(0 <= r.score <= 1 for r in seen)
    odd = identify_languages(docs, model).select("document.text", "lang_pred", "rejected").collect()
    assert {r.text: r.lang_pred for r in odd if r.text in (None, "", "12", "!!")} == dict.fromkeys((None, "", "12", "!!"), "und")
    assert all(r.rejected for r in odd if r.lang_pred == "und")


def test_foreign_and_garbled_texts_are_rejected(spark, labelled):
    texts, _ = labelled
    model = train_languages(texts.where("doc_id % 4 > 0"))
    assert identify_languages(texts, model).where("rejected").count() <= 3
    rng = random.Random(5)
    made = ["".join(rng.choices("qwdfghjcvx ", k=200)) for _ in range(50)] + ["".join(rng.choices("абвгдежзик ", k=200)) for _ in range(50)]
    odd = spark.createDataFrame([(t,) for t in made], "text string")
    assert identify_languages(odd, model).where("rejected").count() >= 98


def test_added_personal_data(spark):
    """The names and numbers are made up for this test."""
    personal = ["Write to jo (at) mail (dot) com", "call 030 1234567", "phone +49 30/1234567", "Fax: (030) 765-4321", "ann.lee [at] post.org",
                "reach me at 0171/5551234", "my mobile is 0151 23456789", "dial 555-010-7788 now"]
    other = ["order 030 1234567", "since 2024-05-17", "page 1990-2005", "version 10.20.30.4000", "look (at) this. Then go", "pi is 3.14159265",
             "invoice 8823 1177 23", "call on 2023-04-12", "1 2 3 4 5 6 7 8 9", "total 12345.6789", "met (at) noon. However"]
    rows = spark.createDataFrame([(text,) for text in [*personal, *other, "+1 (555) 010-9999"]], "text string")
    found = {r.text: r.spans for r in find_personal_data(rows).select("document.text", "spans").collect()}
    assert found["call 030 1234567"] == "number:5:16" and found["phone +49 30/1234567"] == "number:7:20"
    assert found["Write to jo (at) mail (dot) com"] == "spelled:9:31"
    assert found["+1 (555) 010-9999"] == "phone:0:17"  # no second span for a part of it
    assert [text for text in personal if not found[text]] == [] and [text for text in other if found[text]] == []


def test_without_labels_nothing_is_learnt(docs, no_docs, labelled):
    _, labels = labelled
    assert {r.lang_pred for r in identify_languages(docs, train_languages(no_docs)).collect()} == {"und"}
    rules = apply_quality_rules(docs, train_rules(docs, labels.where("false")))
    assert {r.score for r in rules.collect()} == {0.5}
    scores = score_quality(docs, train_quality(docs, labels.where("quality = 1"), word_vectors(no_docs)))
    assert {(r.score, r.predicted) for r in scores.select("score", "predicted").collect()} == {(0.5, 0)}


def test_quality_of_unseen_texts(labelled):
    texts, labels = labelled
    rest, known = texts.where("doc_id % 4 = 0"), labels.where("doc_id % 4 > 0")
    truth = dict(map(tuple, labels.collect()))
    scored = score_quality(rest, train_quality(texts, known, word_vectors(texts))).select("document.doc_id", "predicted")
    assert sum(truth[r.doc_id] == r.predicted for r in scored.collect()) >= 0.95 * rest.count()
    ruled = apply_quality_rules(rest, train_rules(texts, known)).where("not base_failed").select("document.doc_id", "kept")
    ruled = ruled.collect()
    assert sum(truth[r.doc_id] == r.kept for r in ruled) >= 0.95 * len(ruled) > 0


def test_quality_counts(docs, rows, labelled):
    found = apply_quality_rules(docs, train_rules(docs, labelled[1].where("false")), ["doc_id"]).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    key = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(
        [(r[0], *plain.quality_counts(r[1])) for r in rows], key=key)


def test_randomness_of_keys_and_words():
    keys = [system_random.token_urlsafe(40) for _ in range(200)] + [system_random.token_hex(24) for _ in range(200)]
    assert sum(randomness(k) > 1e-3 for k in keys) >= 390
    assert all(randomness(w) < 1e-3 for w in ("internationalizationandlocalization", "a" * 40, "abababababababababababababab"))


def test_source_targets(spark):
    sizes = [("a", 100, 1), ("b", 10, 1), ("c", 1000, 1), (None, 500, 1), ("d", 0, 1)]
    found = source_targets(spark.createDataFrame(sizes, "source string, source_size long, n_docs long")).collect()
    target = {r.source: r.target for r in found}
    # Weights a 1, b 2, c 3, d 1, null 2: b and d are capped, then a; the rest share 2:3.
    assert target == pytest.approx({"a": (1610 - 30) / 6, "b": 30, "c": (1610 - 30) / 2, "d": 0, None: (1610 - 30) / 3})


def test_mix_meets_every_target(docs, rows, no_docs):
    found = mix_sources(docs, ["doc_id", "source"]).select("document.*", "size", "source_size", "target", "taken").collect()
    assert sorted(r.size for r in found) == sorted(len(plain.spaced_words(r[1])) for r in rows)
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(taken[s] == pytest.approx(t, abs=0.51) for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    again = mix_sources(docs, ["doc_id", "source"]).select("document.*", "taken").collect()
    assert Counter(map(tuple, again)) == Counter((r.doc_id, r.source, r.taken) for r in found)
    assert mix_sources(no_docs).count() == 0


def test_written_mix_holds_the_words_taken(docs):
    taken = sum(r.taken for r in mix_sources(docs, ["doc_id"]).collect())
    mix = write_out_mix(docs)
    assert mix.columns == [*docs.columns, "mix_pass"]
    assert sum(len(plain.spaced_words(r.text)) for r in mix.collect()) == taken
