"""Text helpers and the Arrow passes shared by the document jobs.

A pass packs the columns of a document that the caller wants back into one
struct column, so results never clash with the table's own column names.
Python sees about a megabyte of texts at a time, whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gridcast.session import ship_package

CHUNK_BYTES = 1_000_000
#: Bytes of rows that Spark hands to Python at a time; each running task holds a few such batches.
BATCH_BYTES = 16_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()), "array<binary>": pa.list_(pa.binary()),
}

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode().split()


def hashes(words: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for at in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[at:at + n]
        out ^= out >> np.uint64(29)
    return out


def small_batches(docs: DataFrame) -> None:
    """Bound the session's Arrow batches, unless a smaller number of bytes is set; texts can be very long."""
    conf = docs.sparkSession.conf
    now = conf.get(BATCH_SETTING).removesuffix("b")
    if not now.isdigit() or int(now) > BATCH_BYTES:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))


def to_batch(columns: dict, schema: StructType) -> pa.RecordBatch:
    arrays = [value if isinstance(value, pa.Array) else pa.array(value, type=ARROW_TYPES[field.dataType.simpleString()])
              for field, value in ((f, columns[f.name]) for f in schema.fields)]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def chunks(batches: Iterable[pa.RecordBatch], text_of: Callable[[pa.RecordBatch], pa.Array],
           size: int) -> Iterator[pa.RecordBatch]:
    """Slices of batches with about ``size`` bytes in their texts, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(text_of(batch)), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(lengths.astype(np.int64) + 64) // size
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


#: Fewest tasks that share the files of a scan.
SCAN_TASKS = "spark.sql.files.minPartitionNum"


def row_number(docs: DataFrame) -> Column:
    """Number of each row of a stored table, the same whenever the table is read.

    Numbers follow from how files are dealt to tasks.  Unless told, Spark
    deals them by the cores at hand, and rows would get other numbers after
    an executor is lost; so the session keeps the first count.
    """
    spark = docs.sparkSession
    if spark.conf.get(SCAN_TASKS, None) is None:
        spark.conf.set(SCAN_TASKS, str(spark.sparkContext.defaultParallelism))
    return F.monotonically_increasing_id()


def annotate(docs: DataFrame, ddl: str, work: Callable[[list], dict], keep: list[str] | None = None,
             text: str = "text", extra: tuple[str, ...] = (), chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Run ``work`` on lists of texts and return its columns beside each document.

    The result has a struct column ``document`` with the columns ``keep``
    (all by default) and the columns of ``ddl`` that ``work`` returns, one
    value per text.  Columns named in ``extra`` are passed to ``work`` as
    further lists.  No row is moved or dropped.
    """
    ship_package(docs.sparkSession)
    small_batches(docs)
    kept = docs.columns if keep is None else keep
    # A text that is among the kept columns is sent to Python only once.
    inside = text in kept and docs.schema[text].dataType == StringType()
    others = [F.col(f"`{c}`") for c in extra]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"),
                       *(others if inside else [F.col(f"`{text}`").cast("string"), *others]))
    made = StructType.fromDDL(ddl)
    schema = StructType([rows.schema["document"], *made.fields])

    def text_of(batch: pa.RecordBatch) -> pa.Array:
        return batch.column(0).field(text) if inside else batch.column(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text_of, chunk_bytes):
            given = [text_of(part), *part.columns[1 if inside else 2:]]
            out = to_batch(work(*[column.to_pylist() for column in given]), made)
            yield pa.RecordBatch.from_arrays([part.column(0), *out.columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def summarize(docs: DataFrame, ddl: str, work: Callable[[Iterator[list]], Iterator[dict]],
              text: str = "text") -> DataFrame:
    """Partial results of each partition: ``work`` gets all its texts, list by list."""
    ship_package(docs.sparkSession)
    small_batches(docs)
    schema = StructType.fromDDL(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(part.column(0).to_pylist() for part in chunks(batches, lambda batch: batch.column(0), CHUNK_BYTES)):
            yield to_batch(columns, schema)

    return docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)


#: Rows of a few numbers that every executor can hold (about 50 MB).
BROADCAST_ROWS = 500_000


def narrow(few: DataFrame) -> DataFrame:
    """Mark a stored table of a few number columns for broadcast if its row count allows it.

    The other side of the join, often with whole texts, then stays where it
    is.  Larger tables are joined as Spark sees fit.
    """
    return F.broadcast(few) if few.count() <= BROADCAST_ROWS else few


def bounded_sample(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``keys``; all rows if they are fewer."""
    there = rows.count()
    if there <= most:
        return rows
    share = int(0.95 * most / there * 1_000_000)
    return rows.where(F.pmod(F.xxhash64(*keys, F.lit(17)), F.lit(1_000_000)) < share).limit(most)
