"""Continuous jobs on Structured Streaming: file ingest, payer totals and ledger merge.

Each stream reads Parquet files as they land in a folder, keeps its progress in a
checkpoint folder and can be stopped and started again at any point: the source hands
every file to exactly one committed micro-batch, and every write a micro-batch makes is
keyed by its batch id, so a batch replayed after a failure overwrites its own output
instead of adding to it. Per-file decoding uses row windows, which streams refuse, so
it runs on each micro-batch inside ``foreachBatch``, as does the merge into the ledger; running
totals are streaming aggregations whose state lives in the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimframes.plans import claims, convert, remits
from claimframes.plans.decoded import Decoded
from claimframes.plans.ledger import LEDGER_COLUMNS, changed_rows

c = F.col


def land(df: DataFrame, landing_dir: str, order: str | None, n_files: int) -> None:
    """Write a table into a landing folder as ``n_files`` files by ``order``, or as the table stands (for feeding a stream)."""
    name = order or "_place"
    rows = df if order else df.withColumn(name, F.monotonically_increasing_id())
    rows.repartitionByRange(n_files, name).sortWithinPartitions(name).select(*df.columns).write.mode("append").parquet(landing_dir)


def _source(spark: SparkSession, landing_dir: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, schema,
                  files_per_batch: int = 1) -> None:
    """Decode landed X12 files batch by batch: file outcomes, claim and remittance tables, and copies of malformed files."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            d = Decoded(batch, reuse="none")
            folders = {name: os.path.join(out_dir, name, f"batch_id={batch_id}") for name in ("outcomes", "quarantine", "claims", "lines", "claim_payments")}
            outcomes = convert.outcomes(d)
            outcomes.write.mode("overwrite").parquet(folders["outcomes"])
            # The other tables take the malformed files from there, so that faults are looked for once.
            bad = batch.sparkSession.read.schema(outcomes.schema).parquet(folders["outcomes"]).where(c("status") == "quarantined").select("path", "error_codes")
            d.faulty = bad.select("path").distinct()
            copies = batch.select("path", "folder", F.encode(F.coalesce("payload", F.lit("")), "UTF-8").alias("payload")).join(bad, "path")
            tables = {"quarantine": copies, "claims": claims.all_claims(d), "lines": claims.all_lines(d), "claim_payments": remits.claim_payments(d)}
            for name, table in tables.items():
                table.write.mode("overwrite").parquet(folders[name])
        finally:
            batch.unpersist()

    _run(_source(spark, landing_dir, schema, files_per_batch).writeStream.foreachBatch(per_batch), checkpoint)


def ingest_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "outcomes")).select("path", "folder", "status", "error_codes")


def payer_totals_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, schema,
                        files_per_batch: int = 1) -> None:
    """Running payment totals per payer and payment day; late files add to their own day.

    Stage one decodes each micro-batch's remittances into payment rows (keyed by batch id);
    stage two is a streaming aggregation over those rows whose state is checkpointed.
    """
    rows_dir = os.path.join(out_dir, "payment_rows")

    def decode(batch: DataFrame, batch_id: int) -> None:
        d = Decoded(batch.where(c("folder") == "835"), reuse="persist")
        pay = remits.payments(d)
        per_txn = remits.claim_payments(d).groupBy("path", "st_pos").agg(
            F.count(F.lit(1)).alias("txn_claims"), F.sum("paid").alias("paid"))
        rows = pay.drop("n_claims").join(per_txn, ["path", "st_pos"], "left").select(
            "payer_id", "payment_date", "amount",
            F.coalesce(c("txn_claims"), F.lit(0)).cast("bigint").alias("n_claims"),
            c("paid").cast("decimal(18,2)").alias("paid"))
        rows.write.mode("overwrite").parquet(os.path.join(rows_dir, f"batch_id={batch_id}"))
        d.release()

    _run(_source(spark, landing_dir, schema, files_per_batch).writeStream.foreachBatch(decode),
         os.path.join(checkpoint, "decode"))
    rows_schema = "payer_id string, payment_date date, amount decimal(18,2), n_claims bigint, paid decimal(18,2)"
    rows_path = spark._jvm.org.apache.hadoop.fs.Path(rows_dir)
    if not rows_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(rows_path):
        return
    totals = spark.readStream.schema(rows_schema).parquet(rows_dir).groupBy("payer_id", "payment_date").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("total_payment"),
        F.sum("n_claims").alias("n_claims"), F.sum("paid").alias("total_paid"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, "totals"))

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(checkpoint, "totals"))


def payer_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    t = spark.read.parquet(os.path.join(out_dir, "totals"))
    return t.select("payer_id", "payment_date", c("n_payments").cast("bigint").alias("n_payments"),
                    F.coalesce(c("total_payment"), F.lit(0)).cast("decimal(18,2)").alias("total_payment"),
                    c("n_claims").cast("bigint").alias("n_claims"),
                    F.coalesce(c("total_paid"), F.lit(0)).cast("decimal(18,2)").alias("total_paid"))


BUCKETS = 64
NEW_COLUMNS = ("op", "claim_id", "claim_status", "paid_amount", "changed_at", "change_id")


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("ledger_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def start_ledger(ledger: DataFrame, target: str) -> None:
    """Make the target table of a merge from the ledger as it stands; a target that is there already stays."""
    spark = ledger.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(target, "_SUCCESS"))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return
    types = {"op": "string", "claim_id": "string", "claim_status": "string", "paid_amount": "decimal(18,2)", "changed_at": "timestamp_ntz", "change_id": "long"}
    rows = ledger.select(*LEDGER_COLUMNS, F.lit(True).alias("is_posted"), *[F.lit(None).cast(types[x]).alias("new_" + x) for x in NEW_COLUMNS], _bucket())
    rows.write.mode("overwrite").partitionBy("bucket").parquet(target)


def ledger_merge_stream(spark: SparkSession, landing_dir: str, target: str, checkpoint: str, schema,
                        files_per_batch: int = 1) -> None:
    """Merge the change feed into the target table, one micro-batch after the other.

    The target keeps each row as first posted next to the change that decides it: the one with
    the latest changed_at, then the greatest change_id. Repeats and late changes therefore alter
    nothing, whatever batch they arrive in, nor does a batch that is merged again after a stop. Only
    the parts of the table that a batch touches are written again.
    """
    rows_schema = spark.read.parquet(target).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        order = F.struct("changed_at", "change_id")
        new = batch.groupBy("ledger_id").agg(F.max_by(F.struct(*NEW_COLUMNS), order).alias("change")).select("*", _bucket())
        new = new.persist()
        try:
            touched = [row.bucket for row in new.select("bucket").distinct().collect()]
            rows = spark.read.schema(rows_schema).parquet(target).where(c("bucket").isin(touched))
            merged = rows.join(new, ["ledger_id", "bucket"], "full_outer")
            later = c("change").isNotNull() & (c("new_change_id").isNull() | (
                F.struct("change.changed_at", "change.change_id") > F.struct(c("new_changed_at").alias("changed_at"), c("new_change_id").alias("change_id"))))
            decided = {"new_" + x: F.when(later, c("change")[x]).otherwise(c("new_" + x)) for x in NEW_COLUMNS}
            merged.select(*[decided[x].alias(x) if x in decided else c(x) for x in rows_schema.fieldNames()]) \
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target)
        finally:
            new.unpersist()

    _run(_source(spark, landing_dir, schema, files_per_batch).writeStream.foreachBatch(merge), checkpoint)


def merged_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The ledger with all changes merged so far."""
    return changed_rows(spark.read.parquet(target))
