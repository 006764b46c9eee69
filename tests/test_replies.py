"""Acknowledgments of received groups; all ids and amounts are made up for the tests."""

import re

from claimframes.plans.decoded import Decoded
from claimframes.plans.replies import acknowledge
from claimframes.sources.trees import read_tree, write_files
from claimframes.session import checkpoint_dir
from tests.samples import INBOUND_SCHEMA, INSTITUTIONAL, REMITTANCE, inbound_rows, render, text


def test_groups_are_answered_by_valid_files(spark):
    head, body, tail = INSTITUTIONAL[:2], INSTITUTIONAL[2:-2], INSTITUTIONAL[-1:]
    faulty = [s.replace("SE*19*0041", "SE*18*0041") for s in body]
    docs = {"good": render(INSTITUTIONAL, "|", ">", "\n"), "mixed": text([*head, *body, *faulty, "GE*2*41", *tail]), "count": text([*head, *body, "GE*2*41", *tail]),
            "open": text([*head, *body, *tail]), "empty": text([*head, "GE*0*41", *tail]), "cut": text(INSTITUTIONAL[:6]),
            "two": text([*head, *body, "GE*1*41", "GS*HP*A*B*20240201*1100*42*X*005010X221A1", *REMITTANCE[2:-2], "GE*1*42", "IEA*2*000000041"]), "none": "hello"}
    rows = acknowledge(Decoded(spark.createDataFrame(inbound_rows(docs), INBOUND_SCHEMA))).collect()
    assert {(r.path, r.gs_pos): (r.n_received, r.n_accepted, r.code) for r in rows} == {
        ("good", 2): (1, 1, "A"), ("mixed", 2): (2, 1, "P"), ("count", 2): (1, 0, "R"), ("open", 2): (1, 0, "R"), ("empty", 2): (0, 0, "R"),
        ("cut", 2): (1, 0, "R"), ("two", 2): (1, 1, "A"), ("two", len(INSTITUTIONAL)): (1, 1, "A")}
    answers = {f"{r.path}-{r.gs_pos}": r.payload for r in rows}
    assert Decoded(spark.createDataFrame(inbound_rows(answers), INBOUND_SCHEMA)).faults.collect() == []
    mixed = re.sub(r"\*{1}\d{9}\*0", "", answers["mixed-2"]).split("~")
    assert mixed[0][35:103].split("*")[:2] == ["FERNPLAN       ", "ZZ"] and mixed[1].startswith("GS*FA*FERN*LARCH*")
    assert mixed[2:-3] == ["ST*999*0001*005010X231A1", "AK1*HC*41*005010X223A2", "AK2*837*0041*005010X223A2", "IK5*A", "AK2*837*0041*005010X223A2", "IK5*R",
                           "AK9*P*2*2*1", "SE*8*0001"]

    folder = f"{checkpoint_dir(spark)}/replies"
    write_files(spark.createDataFrame(list(answers.items()), "name string, payload string"), folder)
    assert answers.items() <= {r.path: r.payload for r in read_tree(spark, folder).collect()}.items()
