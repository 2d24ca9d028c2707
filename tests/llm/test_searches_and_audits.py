"""Filter audit, hard negatives and sketched duplicates, against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import plain
import pyarrow as pa
import pytest
from gridcast.llm import hard_negatives as hard
from gridcast.llm import odd_sketches as odd
from gridcast.llm.cover_tree import CoverTree, found
from gridcast.llm.filter_audit import audit_filters
from gridcast.llm.hard_negatives import mine_hard_negatives
from gridcast.llm.near_duplicates import shingles
from gridcast.llm.odd_sketches import sketched_duplicates
from pyspark.sql import functions as F


def test_filter_audit(spark, docs, rows, no_docs):
    rng = random.Random(3)
    marks = [(r[0], rng.choice((0, 1, None)), rng.choice((0, 1))) for r in rows] + [(None, 1, 1), (5000, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = audit_filters(docs, labels)
    want = plain.filter_audit([r[:3] for r in rows], marks)
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert len(want) == 3 * 600 and sum(w[4] for w in want) > 10_000
    assert audit_filters(no_docs, labels).count() == 0
    assert audit_filters(docs, labels.where("false")).count() == 3 * 600


def vectors(n, width=8):
    """Made-up vectors with ties, copies and unusable rows."""
    rng = np.random.default_rng(2)
    out = [(int(i), rng.normal(size=width).round(1).tolist(), int(rng.integers(4))) for i in range(n)]
    out += [(n + i, out[i % 7][1], i % 4) for i in range(60)]
    out += [(3000, None, 1), (3001, [1.0] * width, None), (3002, [math.nan] * width, 1), (3003, [math.inf] * width, 1),
            (3004, [None] * width, 1), (3010, [0.0] * width, 2), (3020, [], 2), (3030, [1.0, 1.0], 0)]
    return out + out[10:20] + [(20, [9.0] * width, 3)]


@pytest.mark.parametrize("block", [8192, 50])
def test_hard_negatives(spark, block, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard, "CHUNK_ROWS", block // 5)
    made = vectors(700)
    table = spark.createDataFrame(made, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("x"))
    found = mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    want = plain.hard_negatives(made, lambda i: i % 10 == 0)
    assert len(want) > 1000
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_anchors_travel_to_blocks_without_a_broadcast(spark):
    table = spark.createDataFrame(vectors(100), "vec_id long, embedding array<float>, label int")
    plan = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_cover_tree_skips_clusters_that_cannot_hold_an_answer():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16)) * 100
    points = np.rint(np.repeat(centres, 300, axis=0) + rng.normal(size=(3600, 16)))
    tree, seen = CoverTree(points), []
    queries = np.rint(centres[:3])

    def allowed(windows, places):
        seen.append(len(places))
        return np.ones((len(windows), len(places)), bool)

    keys = tree.search(queries, np.arange(3), np.full(3, -10**9), np.full(3, 10**9), 5, allowed)
    window, product, _ = found(keys)
    for w in range(3):
        assert product[window == w].tolist() == np.sort(points @ queries[w])[::-1][:5].tolist()
    assert sum(seen) < len(points)


@pytest.mark.parametrize("block", [2_000_000, 900])
def test_sketched_duplicates(docs, rows, no_docs, block, monkeypatch):
    monkeypatch.setattr(odd, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(odd, "BLOCK_SKETCHES", max(7, block // 100))
    want = [(doc, n, component, doc == component) for doc, n, component, _ in plain.near_duplicates([r[:2] for r in rows], 85)]
    found = sketched_duplicates(docs, keep=["doc_id"]).select("document.doc_id", "n_shingles", "component_id", "kept")
    want = [(*w[:3], True) if w[2] is None else w for w in want]
    assert Counter(map(tuple, found.collect())) == Counter((d, n, d if c is None else c, k) for d, n, c, k in want)
    assert sketched_duplicates(no_docs).count() == 0


def test_copies_are_joined_without_comparing_all_blocks(spark):
    """Numbers link if they are at most 10 apart: 3000 close ones, a chain, and some far from all."""
    numbers = [i % 11 for i in range(3000)] + [20, 30, 39, 48] + [1000, 2000, 2007]
    members = spark.createDataFrame([(i, i, 5, 1, x) for i, x in enumerate(numbers)],
                                    "set_id long, row long, component long, one int, x int")
    looked = []

    def look(tasks):
        looked.append(tasks.count())

        def run(group):
            x, ids = np.asarray(group["x"]), np.asarray(group["set_id"])
            near = [np.flatnonzero(abs(x - own) <= 10) for own in x]
            return pa.table({"a": np.repeat(ids, [len(n) for n in near]), "b": ids[np.concatenate(near)]})

        return (tasks.select("set_id", "component", "i", "j").join(members.select("set_id", "x"), "set_id")
                .groupBy("component", "i", "j").applyInArrow(run, "a long, b long"))

    found = dict(map(tuple, odd.joined_sets(members, "one", 100, look).collect()))
    assert all(found[i] == 0 for i in range(3004)) and 3004 not in found and found[3005] == found[3006] == 3005
    assert sum(looked) < 4 * len(numbers)  # all pairs of 31 blocks would take 30 times as many


def test_sketches_of_linked_sets_are_alike():
    rng = random.Random(6)
    most, far = odd.most_different(85), 0
    for _ in range(300):
        words = [str(rng.random()) for _ in range(rng.randint(30, 900))]
        one = shingles(" ".join(words))
        cut = int(len(one) * 0.15)
        sketches = [np.frombuffer(odd.odd_sketch(odd.samples(s)), np.uint64) for s in (one, one[cut:], one[len(one) // 2:])]
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= most
        far += np.bitwise_count(sketches[0] ^ sketches[2]).sum() > most
        bands = [set(odd.band_keys(odd.samples(s)).tolist()) for s in (one, one[cut:])]
        assert bands[0] & bands[1]
    assert far > 290
