"""Runnable jobs: each takes a session and the folder holding the landed tables.

The folder holds one Parquet dataset per table (``edi_inbound.parquet``,
``trading_partners.parquet``, ``claim_ledger.parquet``, ...). Jobs that write output of their
own, load a database, run a stream or work in rounds do so when called; the others return a
lazy DataFrame.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimframes.operators import decode, envelopes, json_docs, loops, unnest
from claimframes.plans import (acceptance, acks, analytics, claims, common, convert, episodes, fees, followup, ledger, remits,
                               replies, reports, reviews, risk, warehouse)
from claimframes.plans.decoded import Decoded
from claimframes.session import checkpoint_dir, cut_lineage, mounted_path
from claimframes.sources import excel, jdbc, trees
from claimframes.sources.tables import INBOUND_COLUMNS, read_inbound, read_table
from claimframes.streaming import jobs as stream_jobs


def _d(spark: SparkSession, tables_dir: str, *txn_sets: str, guide: str = "") -> Decoded:
    """The decode of all landed files, or of those that can hold the transaction sets a job reads."""
    return Decoded.from_tables(spark, tables_dir, txn_sets=txn_sets, guide=guide)


def _inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_inbound(spark, tables_dir)


# Decoding stages

def x12_delimiters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.delimiters(read_inbound(spark, tables_dir, ("path", "payload")))


def x12_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    segs = decode.segments(read_inbound(spark, tables_dir, ("path", "payload")))
    return segs.select("path", "seg_pos", "seg_id", "elements")


def x12_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.elements(decode.segments(read_inbound(spark, tables_dir, ("path", "payload"))))


def x12_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.components(decode.segments(read_inbound(spark, tables_dir, ("path", "payload"))))


def x12_interchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.interchanges(decode.segments(read_inbound(spark, tables_dir, ("path", "payload"))))


def x12_functional_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.functional_groups(_d(spark, tables_dir).envelopes)


def x12_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.transactions(_d(spark, tables_dir).envelopes)


def x12_hl_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _d(spark, tables_dir).hl.drop("path_pos")


def x12_envelope_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _d(spark, tables_dir).faults


def x12_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _d(spark, tables_dir)
    return d.with_loops(d.labelled).select(
        "path", "seg_pos", "seg_id", "txn_set", "st_pos", "loop_id", "loop_pos", "parent_loop_id", "parent_loop_pos")


def x12_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _d(spark, tables_dir)
    return loops.nest(d.with_loops(d.labelled))


def _output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written output, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def lasting_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The output folder that all runs of a job over the same tables share, so that a rerun replaces it."""
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return os.path.join(shared, f"{name}-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}")


def convert_and_quarantine(spark: SparkSession, tables_dir: str, folders: list[str] | None = None) -> DataFrame:
    """Convert all landed files, or those of the type folders named; earlier output of these types is replaced."""
    return convert.convert_and_quarantine(_d(spark, tables_dir), lasting_dir(spark, tables_dir, "converted"), folders)


def edi_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Decoded.from_tables(spark, tables_dir, reuse="checkpoint")
    return warehouse.edi_to_tables(d, _output_dir(spark, "tables"))


# Typed tables

def parties(spark, tables_dir):
    return common.parties(_d(spark, tables_dir))


def contacts(spark, tables_dir):
    return common.contacts(_d(spark, tables_dir))


def reference_ids(spark, tables_dir):
    return common.reference_ids(_d(spark, tables_dir))


def dates(spark, tables_dir):
    return common.dates(_d(spark, tables_dir))


def amounts(spark, tables_dir):
    return common.amounts(_d(spark, tables_dir))


def billing_providers(spark, tables_dir):
    return claims.billing_providers(_d(spark, tables_dir, "837"))


def subscribers(spark, tables_dir):
    return claims.subscribers(_d(spark, tables_dir, "837"))


def dependents(spark, tables_dir):
    return claims.dependents(_d(spark, tables_dir, "837"))


def professional_claims(spark, tables_dir):
    return claims.professional_claims(_d(spark, tables_dir, "837", guide=claims.PROFESSIONAL))


def institutional_claims(spark, tables_dir):
    return claims.institutional_claims(_d(spark, tables_dir, "837", guide=claims.INSTITUTIONAL))


def health_codes(spark, tables_dir):
    return claims.health_codes(_d(spark, tables_dir, "837", "278"))


def professional_lines(spark, tables_dir):
    return claims.professional_lines(_d(spark, tables_dir, "837", guide=claims.PROFESSIONAL))


def institutional_lines(spark, tables_dir):
    return claims.institutional_lines(_d(spark, tables_dir, "837", guide=claims.INSTITUTIONAL))


def line_drugs(spark, tables_dir):
    return claims.line_drugs(_d(spark, tables_dir, "837"))


def claim_providers(spark, tables_dir):
    return claims.claim_providers(_d(spark, tables_dir, "837"))


def other_coverage(spark, tables_dir):
    return claims.other_coverage(_d(spark, tables_dir, "837"))


def repricing(spark, tables_dir):
    return claims.repricing(_d(spark, tables_dir, "837"))


def certifications(spark, tables_dir):
    return claims.certifications(_d(spark, tables_dir, "837", "278"))


def line_adjudications(spark, tables_dir):
    return claims.line_adjudications(_d(spark, tables_dir, "837"))


def line_form_answers(spark, tables_dir):
    return claims.line_form_answers(_d(spark, tables_dir, "837"))


def payments(spark, tables_dir):
    return remits.payments(_d(spark, tables_dir, "835"))


def claim_payments(spark, tables_dir):
    return remits.claim_payments(_d(spark, tables_dir, "835"))


def line_payments(spark, tables_dir):
    return remits.line_payments(_d(spark, tables_dir, "835"))


def adjustments(spark, tables_dir):
    return remits.adjustments(_d(spark, tables_dir, "835"))


def ack_batches(spark, tables_dir):
    return acks.ack_batches(_d(spark, tables_dir, "277"))


def ack_claims(spark, tables_dir):
    return acks.ack_claims(_d(spark, tables_dir, "277"))


def ack_lines(spark, tables_dir):
    return acks.ack_lines(_d(spark, tables_dir, "277"))


def review_events(spark, tables_dir):
    return reviews.review_events(_d(spark, tables_dir, "278"))


def review_services(spark, tables_dir):
    return reviews.review_services(_d(spark, tables_dir, "278"))


# Checks and reports

def remit_balance(spark, tables_dir):
    return analytics.remit_balance(_d(spark, tables_dir, "835"))


def claim_balance(spark, tables_dir):
    return analytics.claim_balance(_d(spark, tables_dir, "837"))


def adjustment_rollup(spark, tables_dir):
    return analytics.adjustment_rollup(_d(spark, tables_dir, "835"))


def claim_remit_match(spark, tables_dir):
    return analytics.claim_remit_match(_d(spark, tables_dir, "837", "835"))


def unmatched_remittances(spark, tables_dir):
    return analytics.unmatched_remittances(_d(spark, tables_dir, "837", "835"))


def ack_rejection_reasons(spark, tables_dir):
    return analytics.ack_rejection_reasons(_d(spark, tables_dir, "277"))


def provider_denial_rate(spark, tables_dir):
    return analytics.provider_denial_rate(_d(spark, tables_dir, "837", "835"))


def adjustment_reason_trend(spark, tables_dir):
    return analytics.adjustment_reason_trend(_d(spark, tables_dir, "835"))


def claim_status_history(spark, tables_dir):
    return analytics.claim_status_history(_d(spark, tables_dir))


def denial_rate_by_payer(spark, tables_dir):
    return analytics.denial_rate_by_payer(_d(spark, tables_dir, "835"))


def top_denial_reasons(spark, tables_dir):
    return analytics.top_denial_reasons(_d(spark, tables_dir, "835"))


def payer_payment_summary(spark, tables_dir):
    return analytics.payer_payment_summary(_d(spark, tables_dir, "835"))


def provider_payment_summary(spark, tables_dir):
    return analytics.provider_payment_summary(_d(spark, tables_dir, "835"))


def claim_aging(spark, tables_dir):
    return analytics.claim_aging(_d(spark, tables_dir))


def claim_latest_version(spark, tables_dir):
    return analytics.claim_latest_version(_d(spark, tables_dir, "837"))


def inbound_acknowledgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer to every functional group received; each is also a file of its own in a new folder ``acknowledgments-...``."""
    rows = cut_lineage(replies.acknowledge(_d(spark, tables_dir)))
    name = F.concat(F.sha2("path", 256), F.lit("-"), F.col("gs_pos").cast("string"), F.lit(".x12"))
    trees.write_files(rows.select(name.alias("name"), "payload"), _output_dir(spark, "acknowledgments"))
    return rows


def secondary_billing_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.secondary_billing_due(_d(spark, tables_dir, "837", "835"))


def claims_in_faulty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.claims_in_faulty_files(_d(spark, tables_dir, "837"))


def review_pairs(spark, tables_dir):
    return analytics.review_pairs(_d(spark, tables_dir, "278"))


def review_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of landed files and of real-time messages together."""
    files = _inbound(spark, tables_dir).unionByName(read_table(spark, tables_dir, "edi_realtime", INBOUND_COLUMNS))
    return analytics.review_turnaround(Decoded(decode.files_with(files, ("278",))))


def submission_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each functional group sent in a landed file, and whether its receiver accepted it."""
    return acceptance.submission_acceptance(_inbound(spark, tables_dir), read_table(spark, tables_dir, "edi_acks", INBOUND_COLUMNS))


def review_decision_summary(spark, tables_dir):
    return analytics.review_decision_summary(_d(spark, tables_dir, "278"))


def approx_distinct_members_by_payer(spark, tables_dir):
    return analytics.approx_distinct_members_by_payer(_d(spark, tables_dir, "837"))


def days_to_payment_quantiles(spark, tables_dir):
    return analytics.days_to_payment_quantiles(_d(spark, tables_dir, "835"))


def line_charge_quantiles_by_procedure(spark, tables_dir):
    return analytics.line_charge_quantiles_by_procedure(_d(spark, tables_dir, "837"))


def duplicate_documents(spark, tables_dir):
    return reports.duplicate_documents(_inbound(spark, tables_dir))


def duplicate_interchanges(spark, tables_dir):
    return reports.duplicate_interchanges(_d(spark, tables_dir))


def late_file_report(spark, tables_dir):
    return reports.late_file_report(_d(spark, tables_dir))


def partner_daily_volume(spark, tables_dir):
    return reports.partner_daily_volume(_d(spark, tables_dir))


def sender_validation(spark, tables_dir):
    return reports.sender_validation(_d(spark, tables_dir), read_table(spark, tables_dir, "trading_partners"))


def separator_mismatch(spark, tables_dir):
    return reports.separator_mismatch(_inbound(spark, tables_dir), read_table(spark, tables_dir, "trading_partners"))


def segment_census(spark, tables_dir):
    return reports.segment_census(_d(spark, tables_dir))


# Converted JSON documents

def _converted(spark, tables_dir):
    return read_table(spark, tables_dir, "converted_json", ("path", "folder", "json_text"))


def json_validate(spark, tables_dir):
    return json_docs.json_validate(_converted(spark, tables_dir))


def unnest_all(spark, tables_dir):
    return json_docs.unnest_all(_converted(spark, tables_dir))


def field_census(spark, tables_dir):
    return json_docs.field_census(_converted(spark, tables_dir))


CLAIM_PAYMENT_PATH = ["interchanges", "functional_groups", "transactions", "segments", "LX-2000_loop", "CLP-2100_loop"]
CLAIM_PAYMENT_FIELDS = {"guide": ("functional_groups", "GS_08_Version"), "transaction_number": ("transactions", "ST_02_TransactionSetControlNumber"),
                        "claim_id": ("CLP-2100_loop", "CLP_01"), "status": ("CLP-2100_loop", "CLP_02"), "paid": ("CLP-2100_loop", "CLP_04")}


def unnest_path(spark: SparkSession, tables_dir: str, outer: bool = True) -> DataFrame:
    """Converted documents flattened down to the claims paid; documents and elements without any stay, if ``outer``."""
    docs = json_docs.valid_documents(_converted(spark, tables_dir)).select("path", "json_text")
    return unnest.unnest_json(docs, "json_text", CLAIM_PAYMENT_PATH, CLAIM_PAYMENT_FIELDS, outer)


def flatten_converted_json(spark, tables_dir):
    return json_docs.flatten_converted_json(_converted(spark, tables_dir))


# Ledger, episodes and risk

def _ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "claim_ledger")


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "ledger_changes")


def ledger_reconcile(spark, tables_dir):
    return ledger.ledger_reconcile(_ledger(spark, tables_dir), _d(spark, tables_dir))


def ledger_history(spark, tables_dir):
    return ledger.ledger_history(_ledger(spark, tables_dir), _changes(spark, tables_dir))


def claim_episodes(spark, tables_dir):
    return episodes.claim_episodes(_d(spark, tables_dir, "837", "835"))


def denial_risk_model(spark, tables_dir):
    return risk.denial_risk_model(_d(spark, tables_dir, "837", "835"))


# Workbooks

def _fee_rows(spark, tables_dir):
    books = read_table(spark, tables_dir, "fee_workbooks", ("path", "content"))
    return excel.read_excel(books, "Fees", fees.FEE_SCHEMA)


def excel_read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fees of all readable workbooks; the others are listed with the reason in the job's lasting folder ``unreadable-workbooks``."""
    rows, rejects = _fee_rows(spark, tables_dir)
    rejects.write.mode("overwrite").parquet(lasting_dir(spark, tables_dir, "unreadable-workbooks"))
    return rows


def excel_write_workbooks(spark, tables_dir):
    out_dir = _output_dir(spark, "workbooks")
    manifest = excel.write_excel(_ledger(spark, tables_dir), out_dir, "payer_id", "Postings")
    return manifest.withColumnRenamed("group_value", "payer_id")


def fee_schedule_check(spark, tables_dir):
    return fees.fee_schedule_check(_d(spark, tables_dir, "835"), _fee_rows(spark, tables_dir)[0],
                                   read_table(spark, tables_dir, "trading_partners"))


def fee_schedule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fee schedule from all workbooks, put in place of the database's; unreadable workbooks are listed as in ``excel_read_workbooks``."""
    periods = cut_lineage(fees.fee_schedule_history(excel_read_workbooks(spark, tables_dir), read_table(spark, tables_dir, "trading_partners")))
    jdbc.write_jdbc(periods, _database(spark), "fee_schedule", mode="overwrite", column_types=fees.FEE_COLUMN_TYPES)
    return periods


# Claims database over JDBC (an embedded database in the checkpoint folder when none is given)

QUERY_INSTANCE = ("SELECT ledger_id, claim_id, payer_id, paid_amount, paid_date FROM claim_ledger "
                  "WHERE claim_status = '4'")


def _database(spark):
    """A fresh embedded database; it lives in the driver's JVM, so it serves local-mode sessions only."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("the embedded claims database needs a local-mode session; pass a Connection instead")
    return jdbc.Connection.derby(os.path.join(mounted_path(folder), f"derby-{uuid.uuid4().hex}", "claims"))


def _loaded_ledger(spark, tables_dir, column_types=jdbc.LEDGER_COLUMN_TYPES):
    conn = _database(spark)
    jdbc.write_jdbc(_ledger(spark, tables_dir), conn, "claim_ledger", mode="overwrite", column_types=column_types)
    return conn


def _typed_ledger(df):
    return df.select(*[F.col(x).cast("timestamp_ntz").alias(x) if x == "posted_at" else F.col(x)
                       for x in ledger.LEDGER_COLUMNS])


def jdbc_query_read(spark, tables_dir):
    conn = _loaded_ledger(spark, tables_dir)
    return jdbc.read_jdbc(spark, conn, QUERY_INSTANCE, "ledger_id BIGINT, paid_amount DECIMAL(18,2)")


def _whole_table(spark, conn, table):
    return _typed_ledger(jdbc.read_jdbc_partitioned(spark, conn, f"SELECT * FROM {table}", "ledger_id", custom_schema=jdbc.LEDGER_SCHEMA_OVERRIDE))


def jdbc_partitioned_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger read in parallel, once with bounds that set no stride and once without any; both must agree."""
    conn = _loaded_ledger(spark, tables_dir)
    equal = jdbc.read_jdbc_partitioned(spark, conn, "SELECT * FROM claim_ledger", "ledger_id", 1, 1, 100,
                                       custom_schema=jdbc.LEDGER_SCHEMA_OVERRIDE)
    omitted = _whole_table(spark, conn, "claim_ledger")
    totals = [df.agg(F.count("*"), F.sum("ledger_id"), F.sum("paid_amount")).first() for df in (equal, omitted)]
    if totals[0] != totals[1]:
        raise RuntimeError(f"the two reads differ: {totals}")
    return omitted


def jdbc_write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger written to a new table, appended once more, and read back."""
    conn = _database(spark)
    rows = _ledger(spark, tables_dir)
    jdbc.write_jdbc(rows, conn, "ledger_copy", mode="overwrite", column_types=jdbc.LEDGER_COLUMN_TYPES)
    jdbc.append_once(rows, conn, "ledger_copy", column_types=jdbc.LEDGER_COLUMN_TYPES)
    return _whole_table(spark, conn, "ledger_copy")


def ledger_staged_upsert(spark, tables_dir):
    conn = _loaded_ledger(spark, tables_dir, column_types=None)
    jdbc.staged_upsert("claim_ledger", ledger.winning_changes(_changes(spark, tables_dir)), conn)
    return _whole_table(spark, conn, "claim_ledger")


# Streams (fed from the tables through a landing folder, run to the end, restarted once)

def _streamed(spark, df, landing, order):
    """Land a table in two batches of files; each batch has a file for every core. Gives the files of a batch."""
    files = max(2, spark.sparkContext.defaultParallelism)
    stream_jobs.land(df, landing, order, 2 * files)
    return files


def _stream_dirs(spark, name):
    base = _output_dir(spark, name)
    return os.path.join(base, "landing"), os.path.join(base, "out"), os.path.join(base, "checkpoint")


def x12_stream_ingest(spark, tables_dir):
    inbound = read_inbound(spark, tables_dir)
    landing, out, ckpt = _stream_dirs(spark, "ingest")
    files = _streamed(spark, inbound, landing, "modified_at")
    for _ in range(2):
        stream_jobs.ingest_stream(spark, landing, out, ckpt, inbound.schema, files_per_batch=files)
    return stream_jobs.ingest_outcomes(spark, out)


def stream_payer_daily_totals(spark, tables_dir):
    inbound = read_inbound(spark, tables_dir)
    landing, out, ckpt = _stream_dirs(spark, "totals")
    files = _streamed(spark, inbound, landing, "modified_at")
    for _ in range(2):
        stream_jobs.payer_totals_stream(spark, landing, out, ckpt, inbound.schema, files_per_batch=files)
    return stream_jobs.payer_totals(spark, out)


def ledger_changes_stream_merge(spark, tables_dir):
    changes = _changes(spark, tables_dir)
    landing, out, ckpt = _stream_dirs(spark, "ledger")
    files = _streamed(spark, changes, landing, None)
    stream_jobs.start_ledger(_ledger(spark, tables_dir), out)
    for _ in range(2):
        stream_jobs.ledger_merge_stream(spark, landing, out, ckpt, changes.schema, files_per_batch=files)
    return stream_jobs.merged_ledger(spark, out)
