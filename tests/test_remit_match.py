import os

from claimframes.plans import analytics, claims, remits
from claimframes.plans.decoded import Decoded


def test_unmatched_remittances_equal_brute_force(spark, data_dir):
    d = Decoded.from_tables(spark, os.path.join(data_dir, "sf0.001"))
    keys = {(r["claim_id"], r["billing_npi"]) for r in claims.all_claims(d).collect()
            if r["claim_id"] is not None and r["billing_npi"] is not None}
    want = {}
    for r in remits.remits_with_payment(d).collect():
        if r["claim_id"] is None:
            want[(r["path"], r["clp_pos"])] = "no claim id"
        elif r["payee_npi"] is None:
            want[(r["path"], r["clp_pos"])] = "no payee NPI"
        elif (r["claim_id"], r["payee_npi"]) not in keys:
            want[(r["path"], r["clp_pos"])] = "no submitted claim"
    rows = analytics.unmatched_remittances(d).collect()
    got = {(r["path"], r["clp_pos"]): r["reason"] for r in rows}
    assert len(rows) == len(got)
    assert got == want
    matched = analytics.claim_remit_match(d).where("outcome != 'unmatched'").count()
    assert matched == 0 or len(want) < remits.remits_with_payment(d).count()
    d.release()


def test_adjustment_reason_trend_equals_brute_force(spark, data_dir):
    d = Decoded.from_tables(spark, os.path.join(data_dir, "sf0.001"))
    pay = {(r["path"], r["st_pos"]): (r["payer_id"], r["payment_date"]) for r in remits.payments(d).collect()}
    want = {}
    for r in remits.adjustments(d, keep=("st_pos",)).collect():
        payer, date = pay.get((r["path"], r["st_pos"]), (None, None))
        month = date.replace(day=1) if date is not None else None
        key = (payer, month, r["group_code"], r["reason_code"])
        total, n, claims_seen = want.get(key, (0, 0, set()))
        claims_seen.add((r["path"], r["clp_pos"]))
        want[key] = (total + (r["amount"] or 0), n + 1, claims_seen)
    want = {k: (t, n, len(s)) for k, (t, n, s) in want.items()}
    rows = analytics.adjustment_reason_trend(d).collect()
    got = {(r["payer_id"], r["month"], r["group_code"], r["reason_code"]):
           (r["total_amount"], r["n_adjustments"], r["n_claims"]) for r in rows}
    assert len(rows) == len(got)
    assert got == want
    d.release()


def test_provider_denial_rate_equals_brute_force(spark, data_dir):
    d = Decoded.from_tables(spark, os.path.join(data_dir, "sf0.001"))
    want = {}
    for r in analytics.claim_remit_match(d).collect():
        n, rem, den, charge = want.get(r["billing_npi"], (0, 0, 0, 0))
        is_denied = r["outcome"] == "denied"
        want[r["billing_npi"]] = (n + 1, rem + (r["outcome"] != "unmatched"), den + is_denied,
                                  charge + ((r["charge"] or 0) if is_denied else 0))
    rows = analytics.provider_denial_rate(d).collect()
    got = {r["billing_npi"]: (r["n_submitted"], r["n_remitted"], r["n_denied"], r["denied_charge"]) for r in rows}
    assert got == want
    for r in rows:
        assert r["denial_rate"] == (r["n_denied"] / r["n_remitted"] if r["n_remitted"] else None)
    d.release()
