"""Decode the landed files and write every table built from them.

The list of faulty files is written to the checkpoint folder once (``Decoded`` with
``reuse="checkpoint"``); each table below splits the files it needs itself. Tables that span several
transaction types (segments, loops, nested documents, rejects) are partitioned by type
folder, as are the typed tables that take rows from every type; the others are of one type
each and get a folder of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimframes.operators import loops
from claimframes.plans import acks, claims, common, remits, reviews
from claimframes.plans.decoded import Decoded

c = F.col

# Typed tables, by the name of the folder each is written to.
TYPED_TABLES: dict[str, Callable[[Decoded], DataFrame]] = {
    "parties": common.parties,
    "contacts": common.contacts,
    "reference_ids": common.reference_ids,
    "dates": common.dates,
    "amounts": common.amounts,
    "billing_providers": claims.billing_providers,
    "subscribers": claims.subscribers,
    "dependents": claims.dependents,
    "professional_claims": claims.professional_claims,
    "institutional_claims": claims.institutional_claims,
    "health_codes": claims.health_codes,
    "professional_lines": claims.professional_lines,
    "institutional_lines": claims.institutional_lines,
    "line_drugs": claims.line_drugs,
    "claim_providers": claims.claim_providers,
    "other_coverage": claims.other_coverage,
    "repricing": claims.repricing,
    "certifications": claims.certifications,
    "line_adjudications": claims.line_adjudications,
    "line_form_answers": claims.line_form_answers,
    "payments": remits.payments,
    "claim_payments": remits.claim_payments,
    "line_payments": remits.line_payments,
    "adjustments": remits.adjustments,
    "ack_batches": acks.ack_batches,
    "ack_claims": acks.ack_claims,
    "ack_lines": acks.ack_lines,
    "review_events": reviews.review_events,
    "review_services": reviews.review_services,
}


# Typed tables whose rows come from files of every type.
SHARED_TABLES = ("parties", "contacts", "reference_ids", "dates", "amounts")


def _with_folder(d: Decoded, df: DataFrame) -> DataFrame:
    return df if "folder" in df.columns else d.with_folder(df)


def by_type_tables(d: Decoded) -> dict[str, DataFrame]:
    """The tables written partitioned by type folder."""
    # Both tables assign loops anew, as all segments with their loops take far more room than the files.
    assigned = d.with_loops(d.labelled)
    return {
        "segments": d.labelled.select("path", "folder", "seg_pos", "seg_id", "elements"),
        "loops": _with_folder(d, assigned.select("path", "seg_pos", "seg_id", "txn_set", "st_pos", "loop_id",
                                                 "loop_pos", "parent_loop_id", "parent_loop_pos")),
        "nested": _with_folder(d, loops.nest(assigned)),
        "rejects": d.faults,
    }


def edi_to_tables(d: Decoded, out_dir: str, typed: dict[str, Callable[[Decoded], DataFrame]] | None = None
                  ) -> DataFrame:
    """Write every table under ``out_dir/<table>/`` (overwriting) and return (table, rows) as written."""
    spark = d.inbound.sparkSession
    written = []

    def write(name: str, df: DataFrame, by_type: bool) -> None:
        writer, target = df.write.mode("overwrite"), os.path.join(out_dir, name)
        (writer.partitionBy("folder") if by_type else writer).parquet(target)
        written.append((name, spark.read.schema(df.schema).parquet(target)))

    for name, df in by_type_tables(d).items():
        write(name, df, True)
    for name, build in (typed or TYPED_TABLES).items():
        write(name, _with_folder(d, build(d)) if name in SHARED_TABLES else build(d), name in SHARED_TABLES)
    counts = [df.groupBy().count().select(F.lit(name).alias("table"), c("count").alias("rows")) for name, df in written]
    return reduce(DataFrame.unionByName, counts)
