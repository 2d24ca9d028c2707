"""Documents whose sets of word shingles overlap by a given share or more.

Equal sets are one class and are compared once.  Two different sets that
link differ in few shingles.  With the shingles dealt by hash into two more
parts than they can differ in, at least two parts are equal, so the sums of
the parts' hashes find every candidate pair without comparing documents.

For overlaps under 90 % the parts would be so short that one common phrase
makes them equal.  There, sets meet by their rarest shingles: whatever the
order of all shingles, the first one that two linked sets share stands among
the first of both.

Documents joined by equal parts or rare shingles form a cluster.  Inside it, similar
documents are put into groups, and each group stores the union of its
shingles.  A document's overlap with that union bounds its overlap with any
member, so only groups that could hold a partner are opened and compared.
Large clusters are cut into blocks, and each pair of blocks is its own task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.text import annotate, hashes, narrow, row_number, window_hashes
from gridcast.session import ship_package, stored

#: Words of a shingle, unless the caller asks for another size.
SHINGLE = 3
#: Overlap in percent of the union at which two sets link.
PERCENT = 90
#: Shingles of a cluster's documents that one block holds, about.
BLOCK_SHINGLES = 2_000_000
GROUP = 128
#: Least overlap in percent for which parts are long enough to tell sets apart.
PARTS_FROM = 90
#: Shingles below this hash, a third of all, are ordered by how many sets hold them.
COUNTED = (1 << 64) // 3 - (1 << 63)


def shingles(text: str | None, words_each: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    own = hashes(words, len(words))
    return np.unique(window_hashes(own, min(words_each, len(words))))


def size_levels(most: int) -> list[int]:
    """First sizes of the levels: 1, 2, 4, 7, 11, ... half as large again each."""
    levels = [1]
    while levels[-1] <= most:
        levels.append(levels[-1] * 3 // 2 + 1)
    return levels


def part_keys(tokens: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of the parts of a set, for each size level that it can meet others in.

    A level covers pairs whose smaller set has ``first`` to ``last``
    shingles.  Such sets differ in at most ``last * (100 - percent) /
    percent`` shingles.  An empty part says nothing; two empty parts
    together stand for the rare case that no other parts are equal.
    """
    levels, keys = size_levels(len(tokens)), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens, dtype=np.uint64)])
    for level, (first, after) in enumerate(zip(levels, levels[1:], strict=False)):
        if not first <= len(tokens) or len(tokens) * percent > 100 * (after - 1):
            continue
        differ = (after - 1) * (100 - percent) // percent
        if not differ:
            continue
        parts = differ + 2
        edges = (np.arange(1, parts) * (2.0 ** 64 / parts)).astype(np.uint64)
        cut = np.concatenate([[0], np.searchsorted(tokens, edges), [len(tokens)]])
        full = cut[1:] > cut[:-1]
        number = np.arange(parts).astype(np.uint64) + np.uint64(level << 40)
        part = (sums[cut[1:]] - sums[cut[:-1]]) ^ (number * np.uint64(0x9E3779B97F4A7C15))
        keys.append(part[full])
        empty = number[~full]
        one, two = np.triu_indices(len(empty), 1)
        keys.append(window_hashes(np.stack([empty[one], empty[two]], axis=1).ravel(), 2)[::2])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def first_shingles(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The counted shingles of a set, and so many more that it can miss none in a linked set.

    Hashes are moved to signed numbers of the same order.
    """
    moved = (tokens ^ np.uint64(1 << 63)).view(np.int64)
    return moved[:max(int(np.searchsorted(moved, COUNTED)), len(tokens) * (100 - percent) // 100 + 1)]


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``key`` for the first shingles of each set, rare ones first.

    ``sets`` has ``row``, ``set_id``, ``n`` and the ``first_shingles`` as
    ``keys``.  Linked sets share one of these keys.  A set with more shingles
    of its own than a link allows can link with nothing and is left out.
    """
    room = F.expr(f"cast(n * {100 - percent} div 100 + 1 as int)")
    counted = F.col("key") < COUNTED
    own = stored(sets.select("row", F.explode("keys").alias("key")).where(counted)
                 .groupBy("key").agg(F.count("*").alias("times"), F.min("row").alias("row")).where("times = 1")
                 .groupBy("row").agg(F.count("*").alias("own")), "own-shingles")
    left = stored(sets.join(narrow(own), "row", "left").where(F.coalesce("own", F.lit(0)) < room)
                  .select("set_id", "n", F.explode("keys").alias("key")), "shared-shingles")
    times = left.groupBy("key").agg(F.count("*").alias("times"))
    order = F.struct((~counted).alias("late"), F.when(counted, F.col("times")).otherwise(0).alias("times"), "key")
    ranked = left.join(times, "key").groupBy("set_id", "n").agg(F.sort_array(F.collect_list(order)).alias("keys"))
    return ranked.select("set_id", F.explode(F.slice("keys", F.lit(1), room)).alias("first")).select("set_id", "first.key")


def linked(sets: list[np.ndarray], block: np.ndarray, across: bool, weight: np.ndarray,
           percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Smallest linked row and weighted number of links of each set.

    With ``across`` only pairs from different blocks count.
    """
    size = np.array([len(s) for s in sets])
    # Similar sets share their smallest hash, and so stand together.
    order = np.lexsort([size, np.array([s[0] for s in sets])])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    _, token, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[token] > 1  # a shingle of one set is in no overlap
    owner, token = owner[shared], token[shared]
    start = np.searchsorted(owner, np.arange(len(sets) + 1))
    column = np.full(len(times), -1)
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for at in range(0, len(order), GROUP):
        group = order[at:at + GROUP]
        union = np.unique(np.concatenate([token[start[i]:start[i + 1]] for i in group]))
        column[union] = np.arange(len(union))
        inside = column[token] >= 0
        bound = np.bincount(owner[inside], minlength=len(sets))
        least, most = size[group].min(), size[group].max()
        open_ = (100 * bound >= percent * size) & (100 * size >= percent * least) & (percent * size <= 100 * most)
        rows = np.flatnonzero(open_)
        members = np.zeros((len(union), len(group)), np.float32)
        for i, member in enumerate(group):
            members[column[token[start[member]:start[member + 1]]], i] = 1
        for first in range(0, len(rows), GROUP):
            part = rows[first:first + GROUP]
            asked = np.zeros((len(part), len(union)), np.float32)
            for i, row in enumerate(part):
                own = column[token[start[row]:start[row + 1]]]
                asked[i, own[own >= 0]] = 1
            both = np.rint(asked @ members).astype(np.int64)
            link = 100 * both >= percent * (size[part][:, None] + size[group] - both)
            link &= part[:, None] != group
            if across:
                link &= block[part][:, None] != block[group]
            links[part] += link @ weight[group]
            for i in np.flatnonzero(link.any(axis=1)):
                met = np.unique(root[[part[i], *group[link[i]]]])
                if len(met) > 1:
                    root[np.isin(root, met)] = met[0]
        column[union] = -1
    return root, links


def near_duplicates(docs: DataFrame, percent: int = PERCENT, keep: list[str] | None = None,
                    words_each: int = SHINGLE) -> DataFrame:
    """Component of every document under near-duplicate links.

    Two documents link when their sets of shingles, of ``words_each`` words,
    overlap by ``percent`` of their union.

    Returns ``document``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links reach, the document's own included), ``n_links``
    (other documents linked directly), ``row`` (the document's position) and
    ``group``, equal for the rows of a component.  Texts that are null or
    have no word link with nothing, keep their own id and have no group.
    Repeated rows link with each other.  ``docs`` must be a stored table,
    since its rows are read twice and matched by their position.
    """
    kept = docs.columns if keep is None else keep
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"), "doc_id", "text",
                           row_number(docs).alias("row"))

    by_parts = percent >= PARTS_FROM

    def describe(texts: list) -> dict:
        sets = [shingles(text, words_each) for text in texts]
        return {"n": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets],
                "keys": [part_keys(s, percent).view(np.int64) if by_parts else first_shingles(s, percent) for s in sets]}

    rows = stored(annotate(numbered.select("doc_id", "row", "text"), "n long, set_id long, keys array<bigint>", describe,
                           ["doc_id", "row"]).select("document.*", "n", "set_id", "keys"), "shingle-sets")
    classes = stored(rows.where("set_id is not null").groupBy("set_id")
                     .agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                          F.first("n").alias("n")), "shingle-classes")
    sets = rows.join(narrow(classes.select("row")), "row", "left_semi")
    keys = (sets.select("set_id", F.explode("keys").alias("key")) if by_parts
            else stored(rarest_shingles(sets, percent), "rarest-shingles"))
    lowest = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    clusters = components(keys.join(lowest, "key").select(F.col("set_id").alias("a"), F.col("low").alias("b")))

    # Documents of clusters with several sets, cut into blocks of bounded size.
    chosen = stored(classes.join(clusters, F.col("set_id") == F.col("id")).drop("id"), "cluster-classes")
    blocks = chosen.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    chosen = stored(chosen.join(blocks, "component")
                    .withColumn("block", F.pmod(F.hash("set_id"), F.col("blocks")))
                    .select("row", "set_id", "component", "copies", "block",
                            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")), "cluster-blocks")
    tasks = (numbered.select("row", "text").join(narrow(chosen), "row")
             .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "set_id", "copies", "block", "text"))
    schema = "set_id long, root long, links long"
    ship_package(docs.sparkSession)

    def compare(group: pa.Table) -> pa.Table:
        sets = [shingles(text, words_each) for text in group["text"].to_pylist()]
        block, ids = np.asarray(group["block"]), np.asarray(group["set_id"])
        root, links = linked(sets, block, block.min() != block.max(), np.asarray(group["copies"]), percent)
        return pa.table({"set_id": ids, "root": ids[root], "links": links})

    found = stored(tasks.groupBy("component", "i", "j").applyInArrow(compare, schema), "cluster-links")
    merged = components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy(F.col("set_id").alias("linked")).agg(F.sum("links").alias("links"))
    named = (classes.join(merged, F.col("set_id") == F.col("id"), "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = (named.join(smallest, "component").join(links, F.col("set_id") == F.col("linked"), "left")
             .select(F.col("set_id").alias("class"), F.col("component").alias("group"), "component_id",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    out = rows.join(named, F.col("set_id") == F.col("class"), "left").select(
        "doc_id", "row", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "group")
    if kept == ["doc_id"]:
        return out.select(F.struct("doc_id").alias("document"), *out.columns[1:])
    return numbered.select("document", "row").join(out.drop("doc_id"), "row")


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, words_each: int = SHINGLE) -> DataFrame:
    """Keep one document of each component, that with the smallest ``doc_id``.

    Documents without words are in no component and all stay.
    """
    found = stored(near_duplicates(docs, percent, ["doc_id"], words_each).where("group is not null")
                   .select("document.doc_id", "row", "group"), "groups")
    first = found.groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))["row"].alias("first"))
    others = stored(found.join(first, "group").where("row != first").select("row"), "other-copies")
    numbered = docs.select(F.struct("*").alias("document"), row_number(docs).alias("row"))
    return numbered.join(narrow(others), "row", "left_anti").select("document.*")
