"""Draining a document inbox with Structured Streaming.

The inbox is a folder of Parquet landings of `(path, modified, content)`
rows (or one such file). Each micro-batch runs a handler, a function from the
batch's documents to named output frames plus the documents it failed on, and
commits everything under `out`:

* every output table is written to `<out>/<table>/batch_id=<n>`, replacing
  that folder, so a batch that is replayed after a crash or a lost executor
  rewrites its own rows instead of adding them again;
* documents that went through are recorded in `processed`; a document whose
  path and content were processed before is skipped, so a redelivered file
  changes nothing;
* failed documents go to `quarantine` and are handed to the handler again
  with the next batch, or by the next run if nothing new has landed, until
  they go through.

State therefore lives in the output tables; the stream's checkpoint only
remembers which landings were read. Later batches read the state of earlier
batches only (`batch_id < n`), never the folder they are writing.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

INBOX_SCHEMA = "path string, modified timestamp, content string"
STATE_TABLES = ("processed", "quarantine")
# Batch ids of the output tables leave this much room after each of the stream's
# batches for runs that only retry.
RETRY_ROOM = 1 << 20

# handler(spark, documents, prior) -> (outputs by table name, failed documents),
# where prior(table) gives that output table's rows of earlier batches (or None).
Handler = Callable[[SparkSession, DataFrame, Callable[[str], DataFrame | None]],
                   tuple[dict[str, DataFrame], DataFrame]]


def stream_path(location: str) -> str:
    """A path a file stream source accepts: a folder as is, a single file as
    a glob that matches only that file."""
    if os.path.isfile(location):
        return f"{location[:-1]}[{location[-1]}]"
    return location


def inbox_stream(spark: SparkSession, location: str, prefix: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Documents of one inbox folder (path prefix) as a stream."""
    reader = spark.readStream.schema(INBOX_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(location)).filter(F.col("path").startswith(prefix))


def _fingerprint(docs: DataFrame) -> DataFrame:
    return docs.withColumn("digest", F.sha2(F.coalesce(F.col("content"), F.lit("")), 256))


def _earlier(spark: SparkSession, out: str, table: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(out, table)).filter(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None


def _write(df: DataFrame, out: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(out, table, f"batch_id={batch_id}"))


@dataclass
class InboxJob:
    """One inbox drained into `out` by `handler`."""

    spark: SparkSession
    out: str
    handler: Handler

    def pending(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's documents plus quarantined ones, less those already
        processed, one version per path: the latest delivery (a new arrival
        wins a tie), so a corrected file supersedes its quarantined version."""
        docs = _fingerprint(batch.select("path", "modified", "content")).withColumn("arrival", F.lit(1))
        quarantined = _earlier(self.spark, self.out, "quarantine", batch_id)
        if quarantined is not None:
            docs = docs.unionByName(quarantined.select("path", "modified", "content", "digest")
                                    .withColumn("arrival", F.lit(0)))
        processed = _earlier(self.spark, self.out, "processed", batch_id)
        if processed is not None:
            docs = docs.join(processed.select("path", "digest"), ["path", "digest"], "left_anti")
        latest = F.max_by(F.struct("digest", "modified", "content"), F.struct("modified", "arrival", "digest"))
        return docs.groupBy("path").agg(latest.alias("d")).select("path", "d.digest", "d.modified", "d.content")

    def run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The batch's pending documents are staged as a table first: the
        # handler then works on a plain batch plan, and a lost executor
        # recomputes from the staged files, not from the stream source.
        staged = os.path.join(self.out, "_staged", f"batch_id={batch_id}")
        self.pending(batch, batch_id).write.mode("overwrite").parquet(staged)
        docs = self.spark.read.parquet(staged).persist()
        def prior(table: str) -> DataFrame | None:
            return _earlier(self.spark, self.out, table, batch_id)

        outputs, failed = self.handler(self.spark, docs.select("path", "modified", "content"), prior)
        failed_keys = failed.select("path").distinct()
        for name, df in outputs.items():
            _write(df, self.out, name, batch_id)
        ok = docs.join(failed_keys, "path", "left_anti")
        bad = docs.join(failed_keys, "path", "left_semi")
        _write(ok.select("path", "digest", "modified"), self.out, "processed", batch_id)
        _write(bad.select("path", "digest", "modified", "content"), self.out, "quarantine", batch_id)
        _write(self.spark.range(1), self.out, "finished", batch_id)
        docs.unpersist()
        for df in outputs.values():
            df.unpersist()

    def run_stream_batch(self, batch: DataFrame, stream_id: int) -> None:
        self.run_batch(batch, stream_id * RETRY_ROOM)

    def last_batch(self) -> int | None:
        """Id of the latest finished batch; each one ends with a row in `finished`."""
        done = _earlier(self.spark, self.out, "finished", 1 << 62)
        return None if done is None else done.agg(F.max("batch_id")).first()[0]

    def retry_failures(self) -> None:
        """Hand documents that failed and never went through to the handler again."""
        batch_id = self.last_batch() + 1
        nothing_new = self.spark.createDataFrame([], INBOX_SCHEMA)
        if not self.pending(nothing_new, batch_id).isEmpty():
            self.run_batch(nothing_new, batch_id)

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True):
        writer = (source.writeStream.foreachBatch(self.run_stream_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def report(self, tables: list[str]) -> DataFrame:
        """Rows per output table over all batches; for `quarantine`, the
        documents whose latest outcome is a failure."""
        counts = []
        for name in tables:
            try:
                df = self.spark.read.parquet(os.path.join(self.out, name))
            except AnalysisException:
                counts.append(self.spark.createDataFrame([(name, 0)], "table string, rows bigint"))
                continue
            if name == "quarantine":
                outcomes = df.select("path", "batch_id", F.lit(True).alias("failed"))
                done = _earlier(self.spark, self.out, "processed", 1 << 62)
                if done is not None:
                    outcomes = outcomes.unionByName(done.select("path", "batch_id", F.lit(False).alias("failed")))
                df = (outcomes.groupBy("path").agg(F.max_by("failed", "batch_id").alias("failed"))
                      .filter("failed"))
            counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
        result = counts[0]
        for c in counts[1:]:
            result = result.unionByName(c)
        return result


def drain_inbox(spark: SparkSession, location: str, prefix: str, out: str, handler: Handler,
                tables: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain everything that has landed in the inbox (available-now trigger)
    and report rows per output table. Running it again with the same `out`
    continues from its checkpoint: nothing already processed is redone, and
    failed documents are tried again even if nothing new has landed."""
    job = InboxJob(spark, out, handler)
    before = job.last_batch()
    query = job.start(inbox_stream(spark, location, prefix, max_files_per_trigger),
                      os.path.join(out, "_checkpoint"))
    query.awaitTermination()
    if before is not None and job.last_batch() == before:
        job.retry_failures()
    return job.report([*tables, *STATE_TABLES])
