"""Level trees and nested documents of made-up files, deep, wide, out of order and broken."""

import json
import random

import pytest

from claimframes.operators import loops
from claimframes.operators.hl_tree import hl_tree
from claimframes.plans.decoded import Decoded
from tests.samples import INBOUND_SCHEMA, INSTITUTIONAL, REMITTANCE, inbound_rows, text


def decoded(spark, docs):
    return Decoded(spark.createDataFrame(inbound_rows(docs), INBOUND_SCHEMA), reuse="none")


def review(levels):
    """A service review request with the given HL segments."""
    head = [s.replace("*837*", "*278*").replace("005010X223A2", "005010X217") for s in INSTITUTIONAL[:4]]
    return text([*head, *levels, f"SE*{len(levels) + 3}*0041", *INSTITUTIONAL[-2:]])


def documents(spark, docs):
    d = decoded(spark, docs)
    return {r.path: json.loads(r.document) for r in loops.nest(loops.assign_loops(d.labelled, d.hl)).collect()}


def plain_tree(levels):
    """(id, parent id, status, depth) of each HL, one after the other."""
    ids, found = [level[0] for level in levels], {}
    for i, parent in levels:
        above = found.get(parent)
        if ids.count(i) > 1:
            found[i] = (i, parent, "repeat", None)
        elif parent is None or (above and above[2] == "ok"):
            found[i] = (i, parent, "ok", above[3] + 1 if above else 1)
        else:
            found[i] = (i, parent, "orphan", None)
        yield found[i]


def test_random_trees_equal_a_plain_walk(spark):
    chance, docs = random.Random(1), {}
    for name in range(30):
        levels = [(str(i), None if i == 1 or chance.random() < 0.1 else str(chance.randint(1, max(1, i - 1)))) for i in range(1, 25)]
        if name % 3 == 0:
            levels[chance.randrange(24)] = (str(chance.randint(1, 24)), str(chance.randint(1, 30)))
        docs[str(name)] = levels
    d = decoded(spark, {name: review([f"HL*{i}*{p or ''}*SS*0" for i, p in levels]) for name, levels in docs.items()})
    found = d.hl.orderBy("path", "hl_pos").collect()
    for name, levels in docs.items():
        rows = [r for r in found if r.path == name]
        assert [(r.hl_id, r.parent_id, r.status, r.depth) for r in rows] == list(plain_tree(levels))
        assert all(r.path_ids[-1] == r.hl_id and r.path_pos[-1] == r.hl_pos and len(r.path_ids) == r.depth for r in rows if r.status == "ok")
        assert {r.path_pos[-2] if r.depth > 1 else None for r in rows if r.status == "ok"} == {r.parent_pos for r in rows if r.status == "ok"}


def test_a_transaction_with_very_many_levels(spark):
    levels = ["HL*1**20*1", *[f"HL*{i}*{i - 1 if i % 3 == 0 else 1}*22*1" for i in range(2, 50_001)]]
    found = hl_tree(decoded(spark, {"a": review(levels)}).labelled)
    assert {(r.depth, r.status): r["count"] for r in found.groupBy("depth", "status").count().collect()} == {
        (1, "ok"): 1, (2, "ok"): 33_333, (3, "ok"): 16_666}


def test_forty_chained_levels_nest_in_each_other(spark):
    node = documents(spark, {"a": review([f"HL*{i}*{i - 1 or ''}*SS*1" for i in range(1, 41)])})["a"]
    items = node["interchanges"][0]["functional_groups"][0]["transactions"][0]["segments"]
    assert [list(item) for item in items][0][0] == "BHT_01"
    for i in range(1, 41):
        (name, inner), = items[-1].items()
        assert name.startswith("HL-1000") and inner[0]["HL_01"] == str(i)
        items = inner
    assert len(items) == 1


def test_children_stand_under_their_parent_wherever_they_come(spark):
    levels = ["HL*1**20*1", "HL*2*1*21*1", "HL*3*1*21*1", "NM1*1P*1*DOE", "HL*4*2*22*0", "HL*5*9*22*0"]  # the last one's parent is missing
    segments = documents(spark, {"a": review(levels)})["a"]["interchanges"][0]["functional_groups"][0]["transactions"][0]["segments"]

    def shape(items):
        return [[name.split("_loop")[0], shape(inner)] if isinstance(inner, list) else inner for item in items for name, inner in list(item.items())[:1]]

    assert shape(segments[1:]) == [
        ["HL-1000A", ["1", ["HL-1000B", ["2", ["HL-1000C", ["4"]]]], ["HL-1000B", ["3", ["NM1-1100B", ["1P"]]]]]], ["HL-1000", ["5"]]]


@pytest.mark.parametrize("cut", [0, 1, 2, 5, 12, 20, 21])
def test_broken_files_still_give_whole_json(spark, cut):
    lost = INSTITUTIONAL[:cut] + INSTITUTIONAL[cut + 1:]
    docs = {"lost": text(lost), "twice": text(INSTITUTIONAL[:cut + 1] + INSTITUTIONAL[cut:]), "header": text([*REMITTANCE[:9], REMITTANCE[1], *REMITTANCE[9:]])}
    found = documents(spark, docs)
    assert set(found) == set(docs) - ({"lost"} if cut == 0 else set())
    if cut == 1:
        assert found["lost"]["interchanges"][0]["functional_groups"] == []
