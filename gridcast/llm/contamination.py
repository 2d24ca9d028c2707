"""Passages of a benchmark in documents, by suffix arrays over the documents.

Documents are read in shards.  Each shard's words are numbered by the
benchmark's vocabulary; stretches of other words cannot match and are left
out.  A suffix array over the rest lists every place in the order of the
words that follow it, so a binary search with each benchmark suffix finds
all places of its first 13 words at once.  Matches that go on word by word on
both sides are one longer passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import annotate, letter_words
from gridcast.session import stored

#: Words of a benchmark item that must stand consecutively in a document.
WINDOW = 13
#: A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20
#: Document text that shares a suffix array.
SHARD_BYTES = 3_000_000
#: Benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 8_000_000

#: The longest passage of a document.
LONGEST = "struct<words:bigint,start:bigint,item:string>"
LONGEST_ARROW = pa.struct([("words", pa.int64()), ("start", pa.int64()), ("item", pa.string())])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``words`` ordered by the next ``depth`` words at least, by prefix doubling."""
    rank, known = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-known] = rank[known:]
        key = rank * (int(rank.max(initial=0)) + int(after.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order], prepend=key[order[:1]]) != 0
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(steps) + 1
        known *= 2
    return order


class Benchmark:
    """Distinct windows of the items, and where in the items each one stands.

    Items lie one after the other with a gap between them, so that a place
    tells the item and the word in it.
    """

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        texts = [np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in (*letter_words(text), b"")), np.int32)
                 for _, text in items]
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.names, self.ends, self.size = [name for name, _ in items], ends, size
        gap = self.vocabulary.pop(b"", 0)
        words = np.concatenate([*texts, np.zeros(size, np.int32)])
        words[words == gap] = 0
        last = np.repeat(ends, [len(text) for text in texts]) - 1  # the gap behind each word's item
        start = np.repeat(ends - [len(text) for text in texts], [len(text) for text in texts])
        at = np.arange(len(last))
        places = np.flatnonzero((at < last) & ((last - at >= size) | (at == start)))
        windows = np.lib.stride_tricks.sliding_window_view(words, size)[places]
        windows[np.arange(size) >= (last - at)[places][:, None]] = 0  # a short item is one window
        self.windows, which = np.unique(windows, axis=0, return_inverse=True)
        self.length = np.count_nonzero(self.windows, axis=1)
        self.places = places[np.argsort(which.ravel(), kind="stable")]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(which.ravel(), minlength=len(self.windows)))])

    def passages(self, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and item number of every longest run of matches."""
        n = np.diff(self.first)[which]
        if not n.sum():
            return (np.empty(0, np.int64),) * 3
        place = self.places[np.repeat(self.first[which] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        start, length = np.repeat(at, n), np.repeat(self.length[which], n)
        order = np.lexsort([start, place - start])
        start, place, length = start[order], place[order], length[order]
        new = np.concatenate([[True], (np.diff(start) != 1) | (np.diff(place) != 1)])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        return start[first], start[last] - start[first] + length[last], np.searchsorted(self.ends, place[first], side="right")

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window number of each match in a shard; 0 is a word of no item."""
        empty = np.empty(0, np.int64)
        if not len(self.windows) or not len(words):
            return empty, empty
        edge = np.flatnonzero(np.diff(np.concatenate([[0], words != 0, [0]])))
        long_enough = edge[1::2] - edge[::2] >= self.length.min()
        # Each stretch keeps one place behind it, where the word is 0.
        starts, sizes = edge[::2][long_enough], (edge[1::2] - edge[::2])[long_enough] + 1
        if not len(starts):
            return empty, empty
        place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        text = np.append(words, 0)[place]
        order = suffix_array(text, self.size)
        padded = np.concatenate([text, np.zeros(self.size, np.int64)])
        ahead = np.arange(self.size)

        def bound(after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.windows), np.int64), np.full(len(self.windows), len(text))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                apart = padded[order[middle][:, None] + ahead] - self.windows[open_]
                apart[ahead >= self.length[open_][:, None]] = 0
                first = apart[np.arange(len(open_)), (apart != 0).argmax(axis=1)]
                below = first <= 0 if after else first < 0
                low[open_[below]] = middle[below] + 1
                high[open_[~below]] = middle[~below]
            return low

        low, high = bound(False), bound(True)
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        return place[order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]], which


def merge(spans: np.ndarray) -> list[int]:
    """Starts and ends of the union of (start, end) rows, alternating."""
    out: list[int] = []
    for start, end in spans[np.lexsort(spans.T[::-1])].tolist():
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = 1 + size // block_bytes
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) for k in range(n)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, size: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in every document.

    An item of fewer than ``size`` words, but not none, must occur whole.
    Returns ``document``, ``n_words``, ``n_hit`` (words inside any match),
    ``n_items``, ``items_sha256``, ``contaminated``, ``spans`` (hit words as
    start:end) and the longest verbatim passage: ``match_words``,
    ``match_start`` and ``match_item`` (of equals the first in the document,
    then the smallest item; null without one).  Null and empty texts on either
    side match nothing.  A benchmark larger than ``block_bytes`` is searched
    in several passes, so neither the driver nor a task holds more of it.
    """
    parts = blocks(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text"),
                   block_bytes)
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("document"),
                        "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("items"),
                        F.lit(None).cast(LONGEST).alias("longest"))
    for number, part in enumerate(parts):
        index = Benchmark([(r.item_id, r.text) for r in part.collect()], size)

        def work(texts: list, spans: list, items: list, longest: list, index: Benchmark = index) -> dict:
            split = [letter_words(text) for text in texts]
            lengths = np.array([len(words) + 1 for words in split])
            number_of = index.vocabulary.get
            shard = np.fromiter((number_of(w, 0) for words in split for w in (*words, b"")), np.int64, lengths.sum())
            at, which = index.search(shard)
            first = np.cumsum(lengths) - lengths
            start, length, item = index.passages(at, which)
            owner = np.searchsorted(first, start, side="right") - 1
            order = np.argsort(owner, kind="stable")
            cuts = np.flatnonzero(np.diff(owner[order], prepend=-1))
            for mine in np.split(order, cuts[1:]) if len(order) else []:
                doc = owner[mine[0]]
                begin = start[mine] - first[doc]
                rows = np.stack([begin, begin + length[mine]], axis=1)
                spans[doc] = merge(np.concatenate([rows, np.array(spans[doc], np.int64).reshape(-1, 2)]))
                items[doc] = sorted({*items[doc], *(index.names[i] for i in np.unique(item[mine]))})
                most = length[mine].max()
                best = [(-int(most), int(begin[i]), index.names[item[mine[i]]]) for i in np.flatnonzero(length[mine] == most)]
                if longest[doc]:
                    best.append((-longest[doc]["words"], longest[doc]["start"], longest[doc]["item"]))
                words, at_, name = min(best)
                longest[doc] = {"words": -words, "start": at_, "item": name}
            return {"n_words": lengths - 1, "spans": spans, "items": items, "longest": pa.array(longest, LONGEST_ARROW)}

        last = number == len(parts) - 1
        found = found.withColumn("packed", F.struct("document", *[] if last else ["text"]))
        found = annotate(found, f"n_words long, spans array<long>, items array<string>, longest {LONGEST}", work, ["packed"],
                         extra=("spans", "items", "longest"), chunk_bytes=SHARD_BYTES).select(
            "document.packed.*", "n_words", "spans", "items", "longest")
        if not last:
            found = stored(found, "contamination-block")
    pairs = F.expr("""transform(filter(sequence(0, size(spans)), i -> i % 2 = 0 and i < size(spans)),
                                i -> struct(spans[i] as start, spans[i + 1] as end))""")
    return (found.withColumn("pairs", pairs)
            .withColumn("n_hit", F.aggregate("pairs", F.lit(0).cast("long"), lambda sum_, p: sum_ + p["end"] - p["start"]))
            .select("document", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
                    F.array_join(F.transform("pairs", lambda p: F.concat_ws(":", p["start"], p["end"])), ",").alias("spans"),
                    F.col("longest.words").alias("match_words"), F.col("longest.start").alias("match_start"),
                    F.col("longest.item").alias("match_item")))
