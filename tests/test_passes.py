"""Tables that need one pass over the files make no more, and still keep the transactions of a file apart."""

from datetime import date

import pytest

from claimframes.plans import analytics, claims, remits
from claimframes.plans.decoded import Decoded
from tests.samples import INBOUND_SCHEMA, INSTITUTIONAL, REMITTANCE, inbound_rows, text


def twice(segments: list[str], last: int, changes: dict[str, str]) -> str:
    """A made-up file with its transaction a second time, changed; `last` is the place of its SE."""
    again = "~".join(segments[2:last + 1])
    for old, new in changes.items():
        again = again.replace(old, new)
    return text([*segments[:last + 1], again, segments[-2].replace("GE*1", "GE*2"), segments[-1]])


@pytest.fixture(scope="module")
def files(spark):
    docs = {"a": twice(INSTITUTIONAL, 20, {"0041": "0043", "20240115": "20240116", "C41": "C43"}),
            "b": twice(REMITTANCE, 14, {"0042": "0044", "20240201": "20240202", "C41": "C44", "XX*0000000007": "XX*0000000008"})}
    d = Decoded(spark.createDataFrame(inbound_rows(docs), INBOUND_SCHEMA))
    yield d
    d.release()


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def passes(df, txn_set: str) -> int:
    """How often the files that can hold a transaction set are read."""
    return plan(df).count(f", 4, 1), {txn_set}))")


def test_claims_take_the_payment_of_their_own_transaction_in_one_pass(files):
    rows = remits.remits_with_payment(files)
    assert passes(rows, "835") == 1
    assert {(r.claim_id, r.payee_npi, r.payment_date, r.n_lines) for r in rows.collect()} == {
        ("C41", "0000000007", date(2024, 2, 1), 2), ("C44", "0000000008", date(2024, 2, 2), 2)}


def test_submission_dates_come_with_the_claims(files):
    rows = analytics.claim_status_history(files)
    assert passes(rows, "837") == 1
    assert {(r.claim_id, r.event_date) for r in rows.where("event = 'submitted'").collect()} == {
        ("C41", date(2024, 1, 15)), ("C43", date(2024, 1, 16))}


def test_open_claims_are_aged_in_one_pass(files):
    rows = analytics.claim_aging(files)
    assert passes(rows, "837") == 1
    assert [(r.payer_id, r.bucket, r.n_claims) for r in rows.collect()] == [("P1", "0-30", 1)]


def test_claims_order_nothing_of_their_lines(files):
    assert "CLM" in plan(claims.all_claims(files)) and "SVD" not in plan(claims.all_claims(files))
