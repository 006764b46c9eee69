"""Decoding hand-written documents: separators, segments, scopes and typed tables."""

from datetime import date
from decimal import Decimal

import pytest

from claimframes.operators.decode import delimiters, segments
from claimframes.plans import claims, remits
from claimframes.plans.decoded import Decoded
from tests.samples import INBOUND_SCHEMA, INSTITUTIONAL, REMITTANCE, inbound_rows, render, text


def decoded(spark, docs, folder="837I"):
    return Decoded(spark.createDataFrame(inbound_rows(docs, folder), INBOUND_SCHEMA), reuse="none")


def test_delimiters_read_from_fixed_positions(spark):
    docs = {"a": text(INSTITUTIONAL), "b": render(INSTITUTIONAL, "|", ">", "'"), "empty": "",
            "junk": "hello world", "short": "ISA*00*"}
    rows = {r.path: r for r in delimiters(spark.createDataFrame(inbound_rows(docs), INBOUND_SCHEMA)).collect()}
    assert (rows["a"].element_sep, rows["a"].repetition_sep, rows["a"].component_sep,
            rows["a"].segment_terminator) == ("*", "^", ":", "~")
    assert (rows["b"].element_sep, rows["b"].component_sep, rows["b"].segment_terminator) == ("|", ">", "'")
    for p in ("empty", "junk", "short"):
        assert rows[p].has_isa is False and rows[p].element_sep is None


@pytest.mark.parametrize("element,component,terminator,line_break", [
    ("*", ":", "~", ""), ("|", ">", "'", ""), ("^", "\\", "~", "\r\n"), ("*", ":", "\n", ""), ("*", ":", "~", "\n"),
])
def test_segments_do_not_depend_on_separators_or_line_breaks(spark, element, component, terminator, line_break):
    payload = render(INSTITUTIONAL, element, component, terminator, line_break)
    segs = segments(spark.createDataFrame(inbound_rows({"x": payload}), INBOUND_SCHEMA)).orderBy("seg_pos").collect()
    assert [s.seg_id for s in segs] == [s.split("*")[0] for s in INSTITUTIONAL]
    assert [s.seg_pos for s in segs] == list(range(1, len(INSTITUTIONAL) + 1))
    clm = segs[10]
    assert clm.elements == ["CLM", "C41", "130.75", "", "", "13" + component + "A" + component + "1"]


def test_unterminated_last_segment_is_still_read(spark):
    payload = text(INSTITUTIONAL)[:-1] + "\n"
    segs = segments(spark.createDataFrame(inbound_rows({"x": payload}), INBOUND_SCHEMA)).collect()
    assert len(segs) == len(INSTITUTIONAL)
    assert all(s.unterminated for s in segs)


def test_institutional_lines_and_claim(spark):
    d = decoded(spark, {"a": text(INSTITUTIONAL)})
    lines = sorted(claims.institutional_lines(d).collect(), key=lambda r: r.lx_pos)
    got = [(r.claim_id, r.line_no, r.revenue_code, r.procedure_code, r.charge, r.units, r.service_date)
           for r in lines]
    assert got == [("C41", 1, "0301", "P0001", Decimal("130.00"), Decimal("2.0000"), date(2024, 1, 10)),
                   ("C41", 2, "0302", "P0002", Decimal("0.75"), Decimal("1.0000"), None)]
    (claim,) = claims.institutional_claims(d).collect()
    assert (claim.claim_id, claim.charge, claim.facility_code, claim.facility_qualifier, claim.frequency_code) == \
        ("C41", Decimal("130.75"), "13", "A", "1")
    assert (claim.billing_npi, claim.subscriber_member_id, claim.payer_id, claim.n_lines) == \
        ("0000000007", "M007", "P1", 2)
    assert claim.patient_is_dependent is False


def test_subscriber_and_other_coverage_stay_apart(spark):
    d = decoded(spark, {"a": text(INSTITUTIONAL)})
    (sub,) = claims.subscribers(d).collect()
    assert (sub.member_id, sub.payer_id, sub.last_name) == ("M007", "P1", "ALDER")
    (other,) = claims.other_coverage(d).collect()
    assert (other.other_member_id, other.other_payer_id, other.payer_responsibility) == ("M008", "P2", "S")
    providers = claims.claim_providers(d).collect()
    assert providers == []


def test_remittance_adjustments_and_balance(spark):
    d = decoded(spark, {"r": text(REMITTANCE)}, folder="835")
    adj = sorted((r.group_code, r.reason_code, r.amount, r.level) for r in remits.adjustments(d).collect())
    assert adj == [("CO", "161", Decimal("-0.50"), "line"), ("CO", "45", Decimal("30.00"), "line"),
                   ("PR", "2", Decimal("10.00"), "line")]
    (claim,) = remits.claim_payments(d).collect()
    assert (claim.claim_id, claim.charge, claim.paid, claim.patient_resp, claim.n_lines) == \
        ("C41", Decimal("130.75"), Decimal("91.25"), Decimal("10.00"), 2)
    assert claim.charge - claim.paid == sum(a[2] for a in adj)
    (pay,) = remits.payments(d).collect()
    assert (pay.amount, pay.payment_date, pay.payer_name, pay.payee_npi, pay.n_claims) == \
        (Decimal("91.25"), date(2024, 2, 1), "FERN PLAN", "0000000007", 1)


def _faults(spark, payload):
    d = decoded(spark, {"f": payload})
    return {r.error_code: r.first_seg_pos for r in d.faults.collect()}


def test_sound_file_has_no_fault(spark):
    assert _faults(spark, text(INSTITUTIONAL)) == {}


def test_wrong_segment_count(spark):
    segs = [s if not s.startswith("SE*") else "SE*18*0041" for s in INSTITUTIONAL]
    assert _faults(spark, text(segs)) == {"count_mismatch": 21}


def test_missing_group_trailer(spark):
    segs = [s for s in INSTITUTIONAL if not s.startswith("GE")]
    assert _faults(spark, text(segs)) == {"missing_trailer": 2}


def test_control_number_mismatch_and_unterminated(spark):
    segs = [s if not s.startswith("SE*") else "SE*19*9999" for s in INSTITUTIONAL]
    assert _faults(spark, text(segs)[:-1]) == {"control_mismatch": 21, "unterminated": 23}


def test_text_faults(spark):
    assert _faults(spark, "   \n") == {"empty": None}
    assert _faults(spark, "hello") == {"not_x12": None}
    assert _faults(spark, text(INSTITUTIONAL)[:60]) == {"bad_isa": None}


def test_hl_orphan_and_repeat(spark):
    orphan = [s if s != "HL*2*1*22*0" else "HL*2*9*22*0" for s in INSTITUTIONAL]
    assert _faults(spark, text(orphan)) == {"hl_orphan": 7}
    repeat = [s if s != "HL*2*1*22*0" else "HL*1*1*22*0" for s in INSTITUTIONAL]
    assert set(_faults(spark, text(repeat))) == {"hl_repeat"}


def test_faulty_files_are_left_out_of_tables(spark):
    bad = [s if not s.startswith("SE*") else "SE*18*0041" for s in INSTITUTIONAL]
    d = decoded(spark, {"good": text(INSTITUTIONAL), "bad": text(bad), "copy": text(INSTITUTIONAL)})
    paths = {r.path for r in claims.institutional_lines(d).collect()}
    assert paths == {"good", "copy"}


def test_hl_tree_links_parents_not_just_previous(spark):
    segs = ["ISA*00*          *00*          *ZZ*A              *ZZ*B              *240101*0000*^*00501*000000001*0*T*:",
            "GS*HN*A*B*20240101*0000*1*X*005010X214", "ST*277*0001*005010X214", "BHT*0085*08*T1*20240101*0000*TH",
            "HL*1**20*1", "HL*2*1*21*1", "HL*3*2*19*1", "HL*4*3*PT", "HL*5*2*19*1", "HL*6*5*PT",
            "SE*9*0001", "GE*1*1", "IEA*1*000000001"]
    d = decoded(spark, {"t": text(segs)}, folder="277")
    tree = {r.hl_id: r for r in d.hl.collect()}
    assert tree["5"].parent_pos == 6 and tree["5"].depth == 3 and tree["5"].path_ids == ["1", "2", "5"]
    assert tree["6"].path_ids == ["1", "2", "5", "6"] and tree["6"].status == "ok"
