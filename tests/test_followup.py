"""Answers to submissions and reviews, claims that need work, and fee periods; all names, ids and amounts are made up for the tests."""

import os

from claimframes.plans import acceptance
from claimframes.plans.decoded import Decoded
from claimframes.sources.tables import INBOUND_COLUMNS, read_inbound, read_table
from tests.samples import INBOUND_SCHEMA, INSTITUTIONAL, REMITTANCE, inbound_rows, text


def decoded(spark, docs):
    return Decoded(spark.createDataFrame(inbound_rows(docs), INBOUND_SCHEMA))


def parsed(payload):
    """(position, elements) of each segment, read in plain Python."""
    if not payload.startswith("ISA") or len(payload) < 106:
        return []
    pieces = [x.strip("\r\n") for x in payload.split(payload[105])]
    return [(i, x.split(payload[3])) for i, x in enumerate((x for x in pieces if x), 1)]


def at(elements, *numbers):
    return tuple(elements[n].strip() if elements and n < len(elements) else None for n in numbers)


def test_submission_acceptance_equals_a_plain_search(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    inbound, acks = read_inbound(spark, tables), read_table(spark, tables, "edi_acks", INBOUND_COLUMNS)
    answers = {}
    for f in sorted(acks.collect(), key=lambda r: (r.modified_at, r.path)):
        last = {}
        for _, e in parsed(f.payload):
            last[e[0]] = e
            if e[0] == "ST":
                last.pop("AK1", None)
            if e[0] == "TA1":
                answers[at(e, 1, 2, 3) + at(last["ISA"], 8, 6)] = at(e, 4)[0]
            elif e[0] == "AK9" and "AK1" in last:
                answers[at(last["AK1"], 1, 2) + at(last["GS"], 3, 2)] = (at(e, 1)[0], int(at(e, 4)[0]))
    want = {}
    for f in inbound.collect():
        isa = None
        for pos, e in parsed(f.payload):
            isa = e if e[0] == "ISA" else isa
            if e[0] == "GS":
                want[f.path, pos] = (answers.get(at(isa, 13, 9, 10, 6, 8)), *answers.get(at(e, 1, 6, 2, 3), (None, None)))
    rows = acceptance.submission_acceptance(inbound, acks).collect()
    assert {(r.path, r.gs_pos): (r.interchange_code, r.group_code, r.n_accepted) for r in rows} == want and len(rows) == len(want)
    verdicts = {"R": "rejected", "P": "partial", "A": "accepted", "E": "accepted", None: "unanswered"}
    assert all(r.outcome == ("rejected" if r.interchange_code == "R" else verdicts[r.group_code]) for r in rows)
    assert len({r.outcome for r in rows}) == 4


def remittance(payer, status="1", share="10", day="20240201"):
    return text([s.replace("N1*PR*FERN PLAN", f"N1*PR*FERN PLAN*XV*{payer}").replace("CLP*C41*1*130.75*91.25*10*", f"CLP*C41*{status}*130.75*91.25*{share}*")
                 .replace("CHK************20240201", f"CHK************{day}") for s in REMITTANCE])
