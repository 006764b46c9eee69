"""Pruning before the decode, deep levels, dates by position, unnesting and reading folder trees."""

import json

from claimframes.operators import loops
from claimframes.operators.decode import files_with
from claimframes.operators.unnest import unnest_path
from claimframes.plans.decoded import Decoded
from claimframes.sources.tables import read_json
from claimframes.sources.trees import read_tree
from tests.samples import INBOUND_SCHEMA, INSTITUTIONAL, REMITTANCE, inbound_rows, render, text


def inbound(spark, docs):
    return spark.createDataFrame(inbound_rows(docs), INBOUND_SCHEMA)


def test_files_are_pruned_by_set_and_guide(spark):
    files = inbound(spark, {"claims": render(INSTITUTIONAL, "|", ">", "'"), "payments": text(REMITTANCE), "empty": "", "junk": "ST*837"})
    assert [r.path for r in files_with(files, ("837",), "005010X223").collect()] == ["claims"]
    assert {r.path for r in files_with(files, ("837", "835")).collect()} == {"claims", "payments"}
    assert files_with(files).count() == 4


def test_deep_levels_have_names_of_their_own(spark):
    # A made-up review request whose levels each stand below the one before.
    levels = [f"HL*{i}*{i - 1 if i > 1 else ''}*20*1" for i in range(1, 29)]
    head = [s.replace("*837*", "*278*").replace("005010X223A2", "005010X217") for s in INSTITUTIONAL[:4]]
    d = Decoded(inbound(spark, {"a": text([*head, *levels, "SE*31*0041", *INSTITUTIONAL[-2:]])}), reuse="none")
    names = [r.loop_id for r in loops.assign_loops(d.labelled, d.hl).where("seg_id = 'HL'").orderBy("seg_pos").collect()]
    assert len(set(names)) == 28 and names[0] == "HL-1000A" and names[26] == "HL-1000A1"


def test_unnesting_keeps_empty_arrays_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, [(7, [(5,), (6,)])]), (2, []), (3, None)], "id int, a array<struct<id:int,b:array<struct<id:int>>>>")
    flat = unnest_path(rows, ["a", "b"])
    assert flat.columns == ["id", "a_id", "b_id"]
    assert sorted(map(tuple, flat.collect()), key=str) == [(1, 7, 5), (1, 7, 6), (2, None, None), (3, None, None)]


def test_folder_trees_are_read_whole(spark, tmp_path):
    files = {"inbound/837/a b%20.edi": "ISA*é\r\nend\n", "inbound/837I/deep/x": "", "inbound/835/y.txt": "one",
             "inbound/835/.late": "two", "inbound/_x/_y/z": "three", "inbound/278/_none": "", "top.edi": "four"}
    for name, payload in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(payload.encode())
    found = {r.path: (r.folder, r.payload, r.size_bytes) for r in read_tree(spark, str(tmp_path)).collect()}
    assert found == {name: (name.split("/")[1] if "/" in name else None, payload, len(payload.encode())) for name, payload in files.items()}
    # Spark's file readers would list all files on the driver.
    assert "FileScan" not in read_tree(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    (tmp_path / "none").mkdir()
    assert read_tree(spark, str(tmp_path / "none")).count() == 0


def test_json_folders_take_a_schema_or_infer_one(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"x":\n 1}')
    (tmp_path / "b.json").write_text('{"x": 2, "y": "z"}')
    assert sorted(r.x for r in read_json(spark, str(tmp_path)).collect()) == [1, 2]
    assert read_json(spark, str(tmp_path), "y string").columns == ["y"]


def test_loops_are_assigned_without_joining_segments(spark):
    d = Decoded(inbound(spark, {"a": text(INSTITUTIONAL)}), reuse="none")
    levels = d.hl.localCheckpoint()
    plan = loops.assign_loops(d.labelled, levels)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # levels with their parents


def test_segments_stay_in_place_while_loops_are_assigned(spark):
    d = Decoded(inbound(spark, {"a": text(INSTITUTIONAL)}), reuse="none")
    plan = d.with_loops(d.labelled)._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "Exchange" not in plan.split("Union")[0]


def test_segments_keep_unusual_characters_in_json(spark):
    # Made-up elements with characters that JSON escapes, and with line separators that it does not.
    values = ['a"b\\c', "x\ty", "p q", "r\u0085s:t ", "é😀"]
    rows = spark.createDataFrame([("NM1", ["NM1", v], ":") for v in values], "seg_id string, elements array<string>, comp_sep string")
    found = [json.loads(r[0])["NM1_01"] for r in rows.select(loops.segment_object()).collect()]
    assert found == [v if ":" not in v else {"NM1_01_01": "r\u0085s", "NM1_01_02": "t "} for v in values]
