"""Converted documents, made up for the tests: validation, unnesting and the census of fields against plain walks."""

import json

import pytest

from claimframes.operators import unnest

CLAIMS = [{"CLP_01": "a", "CLP_02": 1}, {"CLP_01": {"CLP_01_01": "x"}}, None]
LOOPS = [{"LX_01": "1"}, {"CLP-2100_loop": CLAIMS}, {"CLP-2100_loop": []}, {"CLP-2100_loop": None}]
DOCS = {
    "full": json.dumps({"groups": [{"GS": "g", "segments": [{"BHT": "0"}, {"LX-2000_loop": LOOPS}]}, {"GS": "h", "segments": []}, {"GS": None}]}),
    "twice": '{"groups": [{"GS": "old", "GS": "new", "segments": [{"LX-2000_loop": [{"CLP-2100_loop": [{"CLP_01": "é\\u00e9"}]}]}]}]}',
    "none": '{"other": [1, {"a": null, "b": [[{"c": 1}]]}]}', "list": "[1]",
    "cut": '{"groups": [', "nan": '{"groups": [{"GS": NaN}]}', "junk": "{} x", "empty": " ", "null": None,
}
ARRAYS = ["groups", "segments", "LX-2000_loop", "CLP-2100_loop"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, "835", v) for k, v in DOCS.items()], "path string, folder string, json_text string").repartition(2)


def walked(element, arrays, outer, positions=(), group=None):
    """(positions, GS of the group, CLP_01) of the rows below an element."""
    items = element.get(arrays[0]) if arrays and isinstance(element, dict) else None
    if not arrays or not items:
        if not arrays or outer:
            claim = element.get("CLP_01") if not arrays and element else None
            yield list(positions), group, json.dumps(claim, separators=(",", ":")) if isinstance(claim, dict) else claim
        return
    for i, item in enumerate(items):
        found = item.get("GS") if arrays[0] == "groups" else group
        yield from walked(item, arrays[1:], outer, (*positions, i), found)


def test_one_level_keeps_or_drops_rows_and_columns(spark):
    rows = spark.createDataFrame([(1, "x", [(7,), (8,)]), (2, "y", []), (3, "z", None)], "id int, name string, a array<struct<id:int>>")
    assert sorted(map(tuple, unnest.unnest_level(rows, "a", outer=False).collect())) == [(1, "x", 7), (1, "x", 8)]
    assert unnest.unnest_level(rows, "a", outer=False, keep=[]).columns == ["id"]
    assert unnest.unnest_level(rows, "a", keep=["name"]).count() == 4
