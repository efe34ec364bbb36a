"""Token files in byte planes.

A file is a Parquet table with one row for each chunk of whole documents. The
chunk's ids are cut into blocks of fixed size; in each block the first bytes of
all ids come first, then the second bytes, and so on, so that the nearly constant
high bytes lie together. Each plane is compressed by itself with zstandard. The
row's other columns index the chunk: where it stands, the ids of its documents
and how many tokens each has. Spark writes and reads the table, so it may lie in
any store that Spark reaches, and a repeated task leaves no second copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kontor.llm.tokens import encoder

BLOCK_IDS = 4096
#: Ids after which a chunk ends with the document at hand.
CHUNK_IDS = 1 << 18
#: Text that one range of the file holds, in bytes.
RANGE_BYTES = 32 << 20

CHUNK_SCHEMA = "range long, chunk long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray, block: int = BLOCK_IDS) -> list[bytes]:
    """Four compressed byte planes of 32-bit ids; the last block is filled up with zeros."""
    padded = np.zeros(-(-len(ids) // block) * block, "<u4")
    padded[:len(ids)] = ids
    planes = padded.view("u1").reshape(-1, block, 4).transpose(2, 0, 1)
    pack = zstandard.ZstdCompressor(level=3)
    return [pack.compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids that to_planes was given."""
    size = -(-n_ids // block) * block
    unpack = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpack.decompress(p, max_output_size=max(size, 1)), "u1") for p in planes], axis=1)
    return np.ascontiguousarray(rows).view("<u4").ravel()[:n_ids]


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode all texts (null: empty), each with the end id, in ascending doc_id
    order, and write them as a token file in a new folder.

    Rows without doc_id come first; equal doc_ids follow in the order of their
    texts' hashes. An empty table gives a file without chunks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-size // RANGE_BYTES))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(tokenizer_path)
        held: list[bytes] = []
        doc_ids: list[int | None] = []
        place, chunk, n = None, 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_pylist([{
                "range": place, "chunk": chunk, "n_ids": len(ids), "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in held], "planes": to_planes(ids)}], schema=arrow_schema)

        for batch in batches:
            for here, doc_id, text in zip(*(batch.column(k) for k in ("range", "doc_id", "text"))):
                place = here.as_py()
                held.append(encode_text(text.as_py()))
                doc_ids.append(doc_id.as_py())
                n += len(held[-1]) // 4
                if n >= CHUNK_IDS:
                    yield row()
                    held, doc_ids, n, chunk = [], [], 0, chunk + 1
        if held:
            yield row()

    arrow_schema = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), ("n_ids", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                              ("planes", pa.list_(pa.binary()))])
    (docs.select("doc_id", "text").repartitionByRange(ranges, "doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .select(F.spark_partition_id().cast("long").alias("range"), "doc_id", "text")
     .mapInArrow(encode, CHUNK_SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before
    it), n_tokens, and ids as little-endian 32-bit integers."""
    chunks = spark.read.parquet(path)
    # One number for each chunk, of CHUNK_IDS ids or more: the list of ranges stays short.
    in_range = Window.partitionBy("range").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (chunks.groupBy("range").agg(F.sum("n_ids").alias("n"))
              .select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("range_start")))
    starts = (chunks.select("range", "chunk", F.coalesce(F.sum("n_ids").over(in_range), F.lit(0)).alias("chunk_start"))
              .join(ranges, "range").select("range", "chunk", (F.col("range_start") + F.col("chunk_start")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                data = from_planes(row["planes"], row["n_ids"]).tobytes()
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(begins + row["start"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids": pa.array([data[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary())})

    return chunks.join(starts, ["range", "chunk"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def token_report(tokens: DataFrame) -> DataFrame:
    """Documents of a token file with the CRC-32 of their ids in place of the ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
