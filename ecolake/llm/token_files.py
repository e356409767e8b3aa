"""Token ids as packed bits, in blocks that can be read from any place.

A token table is a folder of Parquet files with a row per block.  A block
holds the ids of neighbouring documents, each in the fewest bits that the
vocabulary needs:

* ``part``, ``block``: order of the blocks; ``first``: ids before it in its part
* ``doc_ids``, ``ends``: its documents and where each ends in it
* ``width``: bits per id; ``packed``: the ids, most significant bit first

Spark's committer publishes whole files only, so a lost executor leaves none
half written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecolake.llm.bpe import encode_batches, tokenizer

# A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 16

SCHEMA = "part int, block int, first long, doc_ids array<long>, ends array<long>, width int, packed binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits."""
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width :]).tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids from place ``start`` to before ``end`` of a packed block."""
    lo, hi = start * width, end * width
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)[lo // 8 : -(-hi // 8)])[lo % 8 :][: hi - lo]
    whole = np.zeros((end - start, 32), np.uint8)
    whole[:, 32 - width :] = bits.reshape(-1, width)
    return np.packbits(whole).view(">u4").astype("<u4")


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode all texts and write their ids in ascending ``doc_id`` order.

    ``end_id`` follows the ids of every document, also of a null or empty
    text.  Null ``doc_id`` come first; rows that repeat one are written each.
    ``tokenizer_path`` is a file as in ``ecolake.llm.bpe.encode``.
    """
    width = max(tokenizer(tokenizer_path).get_vocab_size() - 1, end_id, 1).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, ids, n = [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in ids])
            values = [part, block, first, doc_ids, ends, width, pack(np.concatenate(ids), width)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=["part", "block", "first", "doc_ids", "ends", "width", "packed"])

        for batch in batches:
            at = batch.column(1).offsets.to_numpy()
            flat = batch.column(1).values.to_numpy()
            for doc_id, a, b in zip(batch.column(0).to_pylist(), at, at[1:]):
                doc_ids.append(doc_id)
                ids.append(np.append(flat[a:b], end_id).astype(np.uint32))
                n += len(ids[-1])
                if n >= block_ids:
                    yield row()
                    block, first = block + 1, first + n
                    doc_ids, ids, n = [], [], 0
        if ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(encode_batches(tokenizer_path), "doc_id long, ids array<int>").mapInArrow(blocks, SCHEMA).write.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit integers, least significant byte first.
    """
    table = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = table.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    # One row per written partition.
    totals = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    blocks = table.join(F.broadcast(totals), "part").select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "ends", "width", "packed")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, ends, width, packed = (c[i] for c in batch.columns)
                ends = np.asarray(ends.values)
                ids = unpack(packed.as_py(), width.as_py(), 0, int(ends[-1]))
                begins = np.concatenate([[0], ends[:-1]])
                texts = [ids[a:b].tobytes() for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(begins + start.as_py()), pa.array(ends - begins), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
