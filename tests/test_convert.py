"""Converting files to nested JSON, the quarantine of malformed files, and reruns."""

import hashlib
import json
import os
import tempfile

from claimframes.plans import warehouse
from claimframes.plans.decoded import Decoded
from tests.samples import INBOUND_SCHEMA, INSTITUTIONAL, REMITTANCE, text

BAD_COUNT = [s if not s.startswith("SE*") else "SE*18*0041" for s in INSTITUTIONAL]


def _inbound(spark):
    rows = [
        ("inbound/837I/TP1/20240115/a.edi", "837I", INSTITUTIONAL, "~"),
        # The same bytes under a second path are a second file.
        ("inbound/837I/TP1/20240115/a_copy.EDI", "837I", INSTITUTIONAL, "~"),
        ("inbound/835/TP2/20240201/r.x12", "835", REMITTANCE, "~"),
        ("inbound/837I/TP1/20240116/bad.txt", "837I", BAD_COUNT, "~\n"),
        ("inbound/837I/TP1/20240116/empty.dat", "837I", None, ""),
        ("inbound/835/TP2/20240202/junk.edi", "835", None, "café not x12"),
    ]
    out = []
    for path, folder, segs, tail in rows:
        payload = text(segs, tail) if segs is not None else tail
        out.append((path, folder, "TP1", payload, len(payload.encode()), None))
    return spark.createDataFrame(out, INBOUND_SCHEMA)


def _files(root):
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs
                  if not f.startswith(".") and not f.startswith("_"))


def sorted_tree(value):
    if isinstance(value, dict):
        return {k: sorted_tree(value[k]) for k in sorted(value)}
    return [sorted_tree(x) for x in value] if isinstance(value, list) else value


def test_tables_written_by_type(spark):
    inbound = _inbound(spark)
    out = tempfile.mkdtemp(prefix="tables-test-")
    typed = {"institutional_lines": warehouse.TYPED_TABLES["institutional_lines"],
             "adjustments": warehouse.TYPED_TABLES["adjustments"], "amounts": warehouse.TYPED_TABLES["amounts"],
             "contacts": warehouse.TYPED_TABLES["contacts"], "parties": warehouse.TYPED_TABLES["parties"]}
    counts = {r.table: r.rows for r in warehouse.edi_to_tables(Decoded(inbound, reuse="none"), out, typed).collect()}
    n_segments = 3 * len(INSTITUTIONAL) + len(REMITTANCE)
    assert counts["segments"] == n_segments and counts["loops"] == n_segments
    assert counts["institutional_lines"] == 4 and counts["adjustments"] == 3
    assert counts["rejects"] == 3
    folders = sorted(n for n in os.listdir(os.path.join(out, "segments")) if n.startswith("folder="))
    assert folders == ["folder=835", "folder=837I"]
    assert {n for n in os.listdir(os.path.join(out, "parties")) if n.startswith("folder=")} == set(folders)
    assert counts["parties"] == 2 * 5 + 3
