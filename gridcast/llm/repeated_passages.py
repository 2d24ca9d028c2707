"""Remove passages that occur more than once, in one document or in several.

A passage is any string of 400 bytes.  Every passage is assigned to the
place inside it whose next 64 bytes have the smallest hash, its anchor, so
equal passages have equal anchors.  The passages of one anchor place overlap
and form a stretch of text; each passage lies in exactly one stretch.

Stretches with an anchor that occurs once hold no repeats.  Equal stretches
are repeats as a whole.  Only different stretches that share an anchor are
looked into.  Their passages are taken 64 at a time, by distance from the
anchor; such neighbours have a core of 337 bytes in common.  Where cores are
equal, only the bytes around them are left to compare.  These short texts,
with the core as a single letter, repeat each other almost everywhere, and a
run-length index finds their matches.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.run_length_index import RunLengthIndex
from gridcast.llm.text import annotate, row_number
from gridcast.session import ship_package, stored

PASSAGE = 400
ANCHOR = 64
#: Neighbouring passages that share a core.
NEIGHBOURS = 64
#: Different surroundings of one core that a run-length index may take on.
MOST_VARIANTS = 8000
#: Surroundings that one run-length index holds, about.
INDEX_ROWS = 8000
#: Bytes of a text that are hashed at a time.
SLICE = 1 << 22


def anchor_stretches(data: bytes, passage: int = PASSAGE) -> tuple[np.ndarray, ...]:
    """Anchor hash, anchor place, start and end of each stretch of a text."""
    found = []
    for at in range(0, max(0, len(data) - passage + 1), SLICE):
        part = np.frombuffer(data, np.uint8, min(len(data) - at, SLICE + passage - 1), at)
        value, known = part.astype(np.uint64) + np.uint64(1), 1
        while known < ANCHOR:
            value = value[:-known] * np.uint64(pow(0x9E3779B97F4A7C15, known, 1 << 64)) + value[known:]
            value ^= value >> np.uint64(31)
            known *= 2
        value *= np.uint64(0xD6E8FEB86659FD93)
        # The place in the low bits picks the first of equal hashes.
        low = np.uint64((1 << 23) - 1)
        ranked = (value & ~low) | np.arange(len(value), dtype=np.uint64)
        wide, n = passage - ANCHOR + 1, len(part) - passage + 1
        blocks = np.full(-(-len(ranked) // wide) * wide, np.iinfo(np.uint64).max, np.uint64)
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, wide)
        forward = np.minimum.accumulate(blocks, axis=1).ravel()
        backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(backward[:n], forward[wide - 1:wide - 1 + n]) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], n) - 1
        found.append((value[anchor[first]], at + anchor[first], at + first, at + last + passage))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 4


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for i in np.argsort(starts, kind="stable").tolist():
        if out and starts[i] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], int(ends[i]))
        else:
            out.append([int(starts[i]), int(ends[i])])
    return [(a, b) for a, b in out]


def digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def surroundings(data: bytes, place: int, start: int, end: int, passage: int) -> list[tuple]:
    """Core hash, first passage, bytes before and bytes after the core, for each set of neighbours."""
    out = []
    for near in range((place - end + passage) // NEIGHBOURS * NEIGHBOURS, place - start + 1, NEIGHBOURS):
        core, stop = place - near, place - near - NEIGHBOURS + 1 + passage
        first, last = max(start, core - NEIGHBOURS + 1), min(end - passage, core)
        out.append((digest(data[core:stop]) ^ near, first, data[first:core], data[stop:last + passage]))
    return out


def matched_passages(cores: np.ndarray, before: list[bytes], after: list[bytes]) -> list[np.ndarray]:
    """For each core with its surroundings, which of its passages others hold too, from 0.

    A passage spans ``NEIGHBOURS`` letters here: the core and all but one
    byte of a full surrounding.
    """
    _, core = np.unique(cores, return_inverse=True)
    pieces = [np.concatenate([np.frombuffer(b, np.uint8).astype(np.int64), [256 + core[i]],
                              np.frombuffer(a, np.uint8).astype(np.int64)])
              for i, (b, a) in enumerate(zip(before, after, strict=True))]
    matched = RunLengthIndex(pieces).matching_statistics()
    out, at = [], 0
    for i, piece in enumerate(pieces):
        # Passages start at or before the core and end behind it.
        starts = np.arange(len(piece) - NEIGHBOURS + 1)
        out.append(starts[matched[at + starts] >= NEIGHBOURS])
        at += len(piece) + 1
    return out


def repeated_passages(docs: DataFrame, keep: list[str] | None = None, passage: int = PASSAGE,
                      most_variants: int = MOST_VARIANTS, with_text: bool = False) -> DataFrame:
    """Remove every byte inside a passage that also starts anywhere else.

    Texts are UTF-8 bytes; matches stay inside a document and are judged on
    the input.  Returns ``document``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed runs), ``kept_sha256`` and, with
    ``with_text``, the remaining bytes as ``kept_bytes``.  Null texts count
    as empty; texts shorter than a passage stay whole; repeated rows remove
    each other.  ``docs`` must be a stored table, since its rows are read
    again and matched by their position.
    """
    kept = docs.columns if keep is None else keep
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"), "text",
                           row_number(docs).alias("row"))
    ship_package(docs.sparkSession)

    def describe(texts: list) -> dict:
        out = defaultdict(list)
        for text in texts:
            data = (text or "").encode()
            anchor, place, start, end = anchor_stretches(data, passage)
            content = np.array([digest(data[a:b]) for a, b in zip(start, end, strict=True)], np.int64)
            # Stretches that the text itself repeats are settled here and passed on once.
            _, first, which, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
            own = times[which] > 1
            out["own"].append([x for span in merge_spans(start[own], end[own]) for x in span])
            for name, values in (("anchor", anchor.view(np.int64)), ("content", content), ("place", place),
                                 ("start", start), ("end", end)):
                out[name].append(values[first])
            out["times"].append(times)
        return out

    columns = ("anchor", "content", "place", "start", "end", "times")
    kinds = ", ".join(f"{c} array<{'long' if c in ('anchor', 'content') else 'int'}>" for c in (*columns, "own"))
    described = stored(annotate(numbered.select("row", "text"), kinds, describe, ["row"]).where("size(anchor) > 0").select("document.*", *columns, "own"),
                       "stretches")
    # An anchor that occurs once holds no repeats; most rows end here.
    stretches = described.select("row", F.explode(F.arrays_zip(*columns)).alias("s")).select("row", "s.*")
    anchors = stretches.groupBy("anchor").agg(F.sum("times").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
    shared = stored(stretches.join(anchors.where("n > 1").drop("n"), "anchor"), "shared-stretches")
    contents = shared.groupBy("anchor", "content", "mixed").agg(
        F.sum("times").alias("copies"), F.min(F.struct("row", "place", "start", "end")).alias("first"))
    equal = (shared.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
             .select("row", "start", "end"))

    # One stretch of each content, for anchors with several contents.
    asked = (contents.where("mixed").select("first.*", "anchor", "copies")
             .groupBy("row").agg(F.collect_list(F.struct("anchor", "copies", "place", "start", "end")).alias("asked")))

    def look_around(texts: list, asked: list) -> dict:
        out = defaultdict(list)
        for text, wanted in zip(texts, asked, strict=True):
            data = text.encode()
            found = [(s["anchor"] ^ core, first, s["copies"], before, after) for s in wanted
                     for core, first, before, after in surroundings(data, s["place"], s["start"], s["end"], passage)]
            for i, name in enumerate(("core", "start", "copies", "before", "after")):
                out[name].append([f[i] for f in found])
        return out

    parts = ("core", "start", "copies", "before", "after")
    around = annotate(numbered.select("row", "text").join(asked, "row"),
                      "core array<long>, start array<int>, copies array<int>, before array<binary>, after array<binary>",
                      look_around, ["row"], extra=("asked",))
    around = stored(around.select("document.row", F.explode(F.arrays_zip(*parts)).alias("s")).select("row", "s.*"),
                    "surroundings")
    # A core that occurs once ends here; equal surroundings are repeats as a
    # whole, and one of them stands for all.
    cores = around.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    met = stored(around.join(cores, "core"), "shared-surroundings")
    variants = stored(met.groupBy("core", "before", "after").agg(
        F.count("*").alias("n"), F.sum("copies").alias("copies"), F.min(F.struct("row", "start")).alias("first")),
        "surrounding-variants")
    size = F.octet_length("before") + F.octet_length("after") + 1 - NEIGHBOURS + passage
    alike = (met.join(variants.where("n > 1").select("core", "before", "after"), ["core", "before", "after"])
             .select("row", "start", (F.col("start") + size).alias("end")))
    crowd = variants.groupBy("core").agg(F.count("*").alias("variants")).where("variants > 1")
    varied = variants.join(crowd, "core").select("core", "before", "after", "copies", "first.*", "variants")
    groups = 1 + (crowd.agg(F.sum("variants")).first()[0] or 0) // INDEX_ROWS

    def index(group: pa.Table) -> pa.Table:
        core, row, start, copies = (np.asarray(group[c]) for c in ("core", "row", "start", "copies"))
        found = matched_passages(core, group["before"].to_pylist(), group["after"].to_pylist())
        out = [(row[i], start[i] + a, start[i] + b) for i, s in enumerate(found) if len(s) and copies[i] == 1
               for a, b in merge_spans(s, s + passage)]
        return pa.table({c: pa.array([o[k] for o in out], pa.int64()) for k, c in enumerate(("row", "start", "end"))})

    matched = (varied.where(F.col("variants") <= most_variants)
               .withColumn("group", F.pmod(F.xxhash64("core"), F.lit(groups)))
               .groupBy("group").applyInArrow(index, "row long, start long, end long"))
    # A core with too many surroundings for one index: count its passages by what surrounds them.
    single = varied.where(F.col("variants") > most_variants).select(
        "core", "before", "after", "copies", "row", "start", F.explode(F.sequence(
            F.lit(0), F.octet_length("before") + F.octet_length("after") + 1 - NEIGHBOURS)).alias("nth")).select(
        "core", "copies", "row", (F.col("start") + F.col("nth")).alias("start"),
        F.expr("substring(before, nth + 1)").alias("left"),
        F.expr(f"substring(after, 1, {NEIGHBOURS - 1} - octet_length(before) + nth)").alias("right"))
    counted = single.groupBy("core", "left", "right").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = (single.where("copies = 1").join(counted, ["core", "left", "right"])
               .select("row", "start", (F.col("start") + passage).alias("end")))
    spans = (equal.unionByName(alike).unionByName(matched).unionByName(counted)
             .groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    spans = spans.join(described.where("size(own) > 0").select("row", "own"), "row", "full")

    def remove(texts: list, starts: list, ends: list, own: list) -> dict:
        out = defaultdict(list)
        for text, start, end, inner in zip(texts, starts, ends, own, strict=True):
            data, rest, at = (text or "").encode(), [], 0
            inner = inner or []
            removed = merge_spans(np.array((start or []) + inner[::2], np.int64), np.array((end or []) + inner[1::2], np.int64))
            for a, b in removed:
                rest.append(data[at:a])
                at = b
            rest = b"".join([*rest, data[at:]])
            out["n_bytes"].append(len(data))
            out["n_removed"].append(len(data) - len(rest))
            out["n_spans"].append(len(removed))
            out["kept_sha256"].append(hashlib.sha256(rest).hexdigest())
            if with_text:
                out["kept_bytes"].append(rest)
        return out

    found = annotate(numbered.join(spans, "row", "left"), "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                     + ", kept_bytes binary" * with_text, remove, ["document"], extra=("starts", "ends", "own"))
    return found.select("document.document", *found.columns[1:])
