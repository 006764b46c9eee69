"""Streams that are stopped and started again, against the same work done at once; all rows are made up for the tests."""

import random

from claimframes.operators import faults
from claimframes.plans import decoded
from claimframes.streaming import jobs
from tests.samples import INBOUND_SCHEMA, INSTITUTIONAL, REMITTANCE, inbound_rows, text

LEDGER_SCHEMA = ("ledger_id long, claim_id string, payer_claim_id string, payer_id string, payee_npi string, claim_status string, charge_amount decimal(18,2), "
                 "paid_amount decimal(18,2), patient_resp decimal(18,2), service_date date, paid_date date, posted_at timestamp_ntz, note string")
CHANGE_SCHEMA = "change_id long, ledger_id long, op string, claim_id string, claim_status string, paid_amount decimal(18,2), changed_at timestamp_ntz, source string"


def test_malformed_files_are_copied_aside_as_they_arrive(spark, tmp_path):
    docs = {"a": text(INSTITUTIONAL), "b": text(REMITTANCE), "c": "é not x12", "d": text(INSTITUTIONAL[:-1])}
    files = spark.createDataFrame(inbound_rows(docs), INBOUND_SCHEMA)
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))
    for condition in ("path < 'c'", "path >= 'c'"):
        jobs.land(files.where(condition), landing, "path", 1)
        jobs.ingest_stream(spark, landing, out, progress, files.schema)
    assert {r.path: r.status for r in jobs.ingest_outcomes(spark, out).collect()} == {
        "a": "converted", "b": "converted", "c": "quarantined", "d": "quarantined"}
    copies = spark.read.parquet(f"{out}/quarantine").collect()
    assert {r.path: (bytes(r.payload).decode(), r.error_codes) for r in copies} == {"c": (docs["c"], ["not_x12"]), "d": (docs["d"], ["missing_trailer"])}


def test_faults_are_looked_for_once_in_each_batch(spark, tmp_path, monkeypatch):
    searches, search = [], faults.segment_faults
    for module in (faults, decoded):
        monkeypatch.setattr(module, "segment_faults", lambda segs: searches.append(segs) or search(segs))
    files = spark.createDataFrame(inbound_rows({"a": text(INSTITUTIONAL), "b": text(INSTITUTIONAL[:-1])}), INBOUND_SCHEMA)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    jobs.land(files, landing, "path", 1)
    jobs.ingest_stream(spark, landing, out, str(tmp_path / "progress"), files.schema)
    assert len(searches) == 1
    assert {r.path for r in spark.read.parquet(f"{out}/claims").collect()} == {"a"}
