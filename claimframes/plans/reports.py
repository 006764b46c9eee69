"""Reports over the landed files: copies, reused control numbers, lateness, volumes, senders.

These read every landed file, sound or not. Joins with the partner directory are plain
joins: Spark broadcasts the directory only when its measured size is under the
broadcast threshold, and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimframes.operators.decode import delimiters
from claimframes.operators.envelopes import functional_groups, interchanges
from claimframes.plans.decoded import Decoded

c = F.col


def _content_key():
    """A fixed-size key for the exact text: SHA-256 digest plus length, so groups never shuffle whole files."""
    return F.struct(F.sha2(c("payload"), 256).alias("digest"), F.length("payload").alias("n"))


def duplicate_documents(inbound: DataFrame) -> DataFrame:
    """Files delivered more than once with identical text, with the first arrival of each group."""
    files = inbound.where(c("payload") != "").select("path", "folder", "partner_id", "modified_at",
                                                      _content_key().alias("key"))
    groups = files.groupBy("key").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min_by(c("path"), F.struct("modified_at", "path")).alias("first_path"),
    ).where(c("group_size") > 1)
    out = files.join(groups, "key")
    return out.select("path", "folder", "partner_id", "group_size", "first_path",
                      (c("path") == c("first_path")).alias("is_first"))


def duplicate_interchanges(d: Decoded) -> DataFrame:
    """Interchange control numbers a sender used more than once, copies told from changed content."""
    isa = interchanges(d.segments)
    files = d.inbound.select("path", "modified_at", _content_key().alias("key"))
    rows = isa.join(files, "path").select(
        F.trim(c("sender_qualifier")).alias("sender_qualifier"), F.trim(c("sender_id")).alias("sender_id"),
        F.trim(c("control_number")).alias("control_number"), "path", "modified_at", "key")
    per_path = rows.groupBy("sender_qualifier", "sender_id", "control_number", "path").agg(
        F.count(F.lit(1)).alias("n"), F.max("modified_at").alias("modified_at"), F.max("key").alias("key"))
    return per_path.groupBy("sender_qualifier", "sender_id", "control_number").agg(
        F.sum("n").cast("bigint").alias("n_interchanges"), F.count(F.lit(1)).alias("n_paths"),
        F.count_distinct("key").alias("n_payloads"), F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    ).where(c("n_interchanges") >= 2)


def late_file_report(d: Decoded) -> DataFrame:
    """Files that landed more than thirty days after their earliest functional group date."""
    gs = functional_groups(d.envelopes).groupBy("path").agg(F.min("group_date").alias("group_date")) \
        .where(c("group_date").isNotNull())
    out = gs.join(d.inbound.select("path", "partner_id", "folder", "modified_at"), "path")
    out = out.select("path", "partner_id", "folder", "group_date", F.to_date("modified_at").alias("arrival_date"))
    out = out.withColumn("days_late", F.datediff("arrival_date", "group_date").cast("int"))
    return out.where(c("days_late") > 30)


def partner_daily_volume(d: Decoded) -> DataFrame:
    """Files, bytes, faulty files, transactions and claims per trading partner and arrival day."""
    counts = d.segments.groupBy("path").agg(
        F.count_if(c("seg_id") == "ST").alias("n_st"), F.count_if(c("seg_id").isin("CLM", "CLP")).alias("n_clm"))
    faulty = d.faults.select("path").distinct().withColumn("faulty", F.lit(True))
    files = d.inbound.select("path", "partner_id", F.to_date("modified_at").alias("arrival_date"), "size_bytes")
    per_file = files.join(counts, "path", "left").join(faulty, "path", "left")
    return per_file.groupBy("partner_id", "arrival_date").agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.count_if(F.coalesce(c("faulty"), F.lit(False))).alias("n_faulty"),
        F.coalesce(F.sum("n_st"), F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce(F.sum("n_clm"), F.lit(0)).cast("bigint").alias("n_claims"))


def sender_validation(d: Decoded, partners: DataFrame) -> DataFrame:
    """Interchanges whose sender is unregistered, inactive, or landed in another partner's mailbox."""
    isa = interchanges(d.segments).join(d.inbound.select("path", "partner_id"), "path")
    registry = partners.select(F.trim("isa_qualifier").alias("q"), F.trim("isa_id").alias("id"),
                               c("partner_id").alias("resolved_partner_id"), "active") \
        .groupBy("q", "id").agg(F.min_by(F.struct("resolved_partner_id", "active"), c("resolved_partner_id"))
                                .alias("r"))
    rows = isa.select("path", "isa_pos", "partner_id", F.trim("sender_qualifier").alias("sender_qualifier"),
                      F.trim("sender_id").alias("sender_id"))
    out = rows.join(registry, (rows["sender_qualifier"] == registry["q"]) & (rows["sender_id"] == registry["id"]),
                    "left")
    reason = (F.when(c("r").isNull(), F.lit("unknown"))
              .when(~F.coalesce(c("r.active"), F.lit(False)), F.lit("inactive"))
              .when(~c("r.resolved_partner_id").eqNullSafe(c("partner_id")), F.lit("mailbox")))
    return out.select("path", "isa_pos", "partner_id", "sender_qualifier", "sender_id",
                      c("r.resolved_partner_id").alias("resolved_partner_id"), reason.alias("reason")) \
        .where(c("reason").isNotNull())


SEPARATORS = (("element", "element_sep", "element_sep"), ("repetition", "repetition_sep", "repetition_sep"),
              ("component", "component_sep", "component_sep"), ("terminator", "segment_terminator", "segment_terminator"))


def separator_mismatch(inbound: DataFrame, partners: DataFrame) -> DataFrame:
    """Files whose separators differ from those registered for their partner."""
    seps = delimiters(inbound).where(c("has_isa")).join(inbound.select("path", "partner_id"), "path")
    reg = partners.select("partner_id", *[c(col).alias("p_" + col) for _, _, col in SEPARATORS],
                          F.lit(True).alias("known"))
    out = seps.join(reg, "partner_id", "left")
    known = F.coalesce(c("known"), F.lit(False))
    names = F.array(*[F.when(~known | ~c(file_col).eqNullSafe(c("p_" + reg_col)), F.lit(name))
                      for name, file_col, reg_col in SEPARATORS])
    out = out.select("path", "partner_id", F.filter(names, lambda x: x.isNotNull()).alias("mismatched"),
                     c("component_sep").alias("file_component_sep"),
                     c("p_component_sep").alias("partner_component_sep"))
    return out.where(F.size("mismatched") > 0)


def segment_census(d: Decoded) -> DataFrame:
    """Segments of each tag per transaction set, with file counts and the widest segment."""
    s = d.labelled
    txn = F.when(c("last_st") > F.coalesce(c("se_before"), F.lit(0)), c("open_txn_set"))
    per_file = s.groupBy("path", txn.alias("txn_set"), "seg_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("elements") - 1).alias("w"))
    return per_file.groupBy("txn_set", "seg_id").agg(
        F.sum("n").cast("bigint").alias("n_segments"), F.count(F.lit(1)).alias("n_files"),
        F.max("w").cast("int").alias("max_elements"))


# DuckDB SQL stating the files that have an identical copy, and the first arrival of each.
DUPLICATE_DOCUMENTS_SQL = """
WITH f AS (SELECT path, folder, partner_id, payload, modified_at FROM edi_inbound WHERE payload <> ''),
g AS (SELECT payload, count(*) AS group_size, arg_min(path, (modified_at, path)) AS first_path
      FROM f GROUP BY payload HAVING count(*) > 1)
SELECT f.path, f.folder, f.partner_id, g.group_size, g.first_path, f.path = g.first_path AS is_first
FROM f JOIN g USING (payload)
"""

# DuckDB SQL stating the files whose separators differ from their partner's registered ones.
SEPARATOR_MISMATCH_SQL = """
WITH s AS (
    SELECT path, partner_id, substr(payload, 4, 1) AS e, substr(payload, 83, 1) AS r,
           substr(payload, 105, 1) AS c, substr(payload, 106, 1) AS t
    FROM edi_inbound WHERE payload LIKE 'ISA%' AND length(payload) >= 106
), j AS (
    SELECT s.*, p.partner_id IS NOT NULL AS known, p.element_sep, p.repetition_sep, p.component_sep,
           p.segment_terminator
    FROM s LEFT JOIN trading_partners p USING (partner_id)
), m AS (
    SELECT path, partner_id, c AS file_component_sep, component_sep AS partner_component_sep,
           list_filter([CASE WHEN NOT known OR e IS DISTINCT FROM element_sep THEN 'element' END,
                        CASE WHEN NOT known OR r IS DISTINCT FROM repetition_sep THEN 'repetition' END,
                        CASE WHEN NOT known OR c IS DISTINCT FROM component_sep THEN 'component' END,
                        CASE WHEN NOT known OR t IS DISTINCT FROM segment_terminator THEN 'terminator' END],
                       lambda x: x IS NOT NULL) AS mismatched
    FROM j
)
SELECT path, partner_id, mismatched, file_component_sep, partner_component_sep FROM m WHERE len(mismatched) > 0
"""
