"""Documents and their token counts in flat files of token ids without an index.

Files are read in blocks. A vectorised search finds the end-of-document ids in each. A document
may begin blocks earlier, so a prefix scan over the blocks of a file carries on where the last
document ended and how many there were.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.sources.workspace import land

BLOCK_TOKENS = 1 << 20


def _ends(end_id: int, kind: np.dtype):
    width = kind.itemsize

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, total in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if not path.startswith("file:///") else path)
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(min(BLOCK_TOKENS, total - start) * width, start * width), kind)
                ends = start + np.flatnonzero(tokens == end_id)
                open_end = start + len(tokens) == total and tokens[-1] != end_id
                yield pa.RecordBatch.from_pydict({"path": [path], "start": [start], "ends": [np.append(ends, total) if open_end else ends]},
                                                 pa.schema([("path", pa.string()), ("start", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    return run


def count_tokens(spark: SparkSession, path: str, end_id: int, dtype: str = "<u4") -> DataFrame:
    """(path, document, start, n_tokens) for every document of the files in folder ``path``.

    Files hold ids of numpy type ``dtype``, by default little-endian unsigned 32-bit, each
    document closed by ``end_id``, which is not counted. ``document`` numbers them from 0 within
    a file, ``start`` is the place of the first token. Tokens after the last end id are a
    document too. Two end ids in a row enclose an empty document; an empty file has none. The store must be one that Arrow can read.
    """
    kind = np.dtype(dtype)
    files = spark.read.format("binaryFile").load(path).select("path", (F.col("length") / kind.itemsize).cast("long").alias("total")).where("total > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(BLOCK_TOKENS))).alias("start"), "total")
    found = land(blocks.repartition("path", "start").mapInArrow(_ends(end_id, kind), "path string, start long, ends array<long>"), "document-ends")

    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    brief = found.select("path", "start", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = brief.select("path", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("from"))
    placed = found.join(carried, ["path", "start"]).select("path", "before", "ends", F.concat(F.array("from"), F.transform("ends", lambda end: end + 1)).alias("starts"))
    each = placed.select("path", "before", F.posexplode(F.arrays_zip("starts", "ends")).alias("place", "span")).where("span.ends IS NOT NULL")
    return each.select("path", (F.col("before") + F.col("place")).alias("document"), F.col("span.starts").alias("start"), (F.col("span.ends") - F.col("span.starts")).alias("n_tokens"))
