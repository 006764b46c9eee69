"""Envelope and scope labelling of segment rows.

``label`` adds, in one window pass over each file's segments in order, the position of
the latest segment of every tracked tag and the open interchange, group, transaction,
hierarchical level, claim, line, remittance claim and service scopes. All later tables
gather from these labels with group-bys keyed on (path, scope position), which reuse the
single path partitioning of this window instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import date6, date8, raw

# Tags whose latest position is tracked for every segment.
TRACKED = ("ISA", "IEA", "GS", "GE", "ST", "SE", "HL", "CLM", "LX", "SBR", "CLP", "SVC", "LIN", "SVD", "LQ",
           "NM1", "N1", "TRN")

# Segments that anchor the REF, DTP, DTM, AMT and QTY segments after them.
ANCHORS = ("BHT", "BPR", "HL", "NM1", "N1", "CLM", "CLP", "SVC", "LX", "LIN", "SBR", "TRN")

# Segments that decide the labels of others; labelling needs no more than these and the rows to be labelled.
LABELLING = tuple(dict.fromkeys((*TRACKED, *ANCHORS)))


def _by_file():
    return Window.partitionBy("path").orderBy("seg_pos")


def _upto():
    return _by_file().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before():
    return _by_file().rowsBetween(Window.unboundedPreceding, -1)


def _last(tag: str) -> Column:
    return F.max(F.when(F.col("seg_id") == F.lit(tag), F.col("seg_pos"))).over(_upto())


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def label(segs: DataFrame) -> DataFrame:
    """Add running envelope and scope positions to every segment row.

    Scopes (null when the segment lies outside one):
    st_pos   transaction: from ST through SE, or up to the next ST, GE or IEA
    gs_pos   functional group: from GS through GE, or up to the next GS or IEA
    isa_pos  interchange: from ISA through IEA, or up to the next ISA
    hl_pos   hierarchical level: from HL to the next HL or SE
    clm_pos  claim: from CLM to the next CLM, HL or SE (clm_id is its CLM01)
    lx_pos   claim line: from LX to the next LX, CLM, HL or SE (inside a claim)
    clp_pos  remittance claim: from CLP to the next CLP, LX or SE (clp_id is its CLP01)
    svc_pos  remittance line: from SVC to the next SVC, CLP, LX or SE
    """
    seg = F.col("seg_id")
    lasts = [_last(t).alias(f"last_{t.lower()}") for t in TRACKED]
    carried = [
        F.last(F.when(seg == "ST", F.struct(raw(1).alias("txn_set"), raw(2).alias("st02"),
                                            raw(3).alias("st03"))), True).over(_upto()).alias("_st"),
        F.last(F.when(seg == "GS", F.struct(raw(6).alias("gs06"), raw(8).alias("gs08"))),
               True).over(_upto()).alias("_gs"),
        F.last(F.when(seg == "HL", F.struct(raw(1).alias("hl_id"), raw(3).alias("level"))),
               True).over(_upto()).alias("_hl"),
        F.max(F.when((seg == "HL") & (raw(3) == "20"), F.col("seg_pos"))).over(_upto()).alias("last_hl20"),
        F.max(F.when((seg == "HL") & (raw(3) == "22"), F.col("seg_pos"))).over(_upto()).alias("last_hl22"),
        F.max(F.when((seg == "HL") & (raw(3) == "23"), F.col("seg_pos"))).over(_upto()).alias("last_hl23"),
        F.last(F.when(seg.isin(*ANCHORS), F.struct(F.col("seg_pos").alias("pos"), seg.alias("id"))),
               True).over(_upto()).alias("_anchor"),
        F.last(F.when(seg == "CLM", F.struct(raw(1).alias("id"))), True).over(_upto()).alias("_clm"),
        F.last(F.when(seg == "CLP", F.struct(raw(1).alias("id"))), True).over(_upto()).alias("_clp"),
        F.max(F.when(seg == "SE", F.col("seg_pos"))).over(_before()).alias("se_before"),
        F.max(F.when(seg == "GE", F.col("seg_pos"))).over(_before()).alias("ge_before"),
        F.max(F.when(seg == "IEA", F.col("seg_pos"))).over(_before()).alias("iea_before"),
    ]
    out = segs.select("*", *lasts, *carried)
    c = F.col
    st_open = c("last_st") > F.greatest(_z(c("se_before")), _z(c("last_ge")), _z(c("last_iea")))
    st_pos = F.when(st_open, c("last_st"))
    out = out.select(
        "*",
        st_pos.alias("st_pos"),
        F.when(c("last_gs") > F.greatest(_z(c("ge_before")), _z(c("last_iea"))), c("last_gs")).alias("gs_pos"),
        F.when(c("last_isa") > _z(c("iea_before")), c("last_isa")).alias("isa_pos"),
    )
    in_txn = c("st_pos").isNotNull()
    hl_pos = F.when(in_txn & (c("last_hl") > c("st_pos")), c("last_hl"))
    clm_pos = F.when(in_txn & (c("last_clm") > F.greatest(c("st_pos"), _z(c("last_hl")))), c("last_clm"))
    lx_pos = F.when(clm_pos.isNotNull() & (c("last_lx") > F.greatest(c("last_clm"), _z(c("last_hl")))),
                    c("last_lx"))
    clp_pos = F.when(in_txn & (c("last_clp") > F.greatest(c("st_pos"), _z(c("last_lx")))), c("last_clp"))
    svc_pos = F.when(in_txn & (c("last_svc") > F.greatest(c("st_pos"), _z(c("last_lx")), _z(c("last_clp")))),
                     c("last_svc"))
    guide = F.coalesce(F.nullif(c("_st.st03"), F.lit("")), c("_gs.gs08"))

    def within_txn(col: Column) -> Column:
        return F.when(in_txn & (col > c("st_pos")), col)

    return out.select(
        *segs.columns,
        "isa_pos", "gs_pos", "st_pos",
        F.when(in_txn, c("_st.txn_set")).alias("txn_set"),
        F.when(in_txn, guide).alias("guide"),
        hl_pos.alias("hl_pos"),
        F.when(hl_pos.isNotNull(), c("_hl.level")).alias("hl_level"),
        clm_pos.alias("clm_pos"), lx_pos.alias("lx_pos"),
        F.when(clm_pos.isNotNull(), c("_clm.id")).alias("clm_id"),
        clp_pos.alias("clp_pos"), svc_pos.alias("svc_pos"),
        F.when(clp_pos.isNotNull(), c("_clp.id")).alias("clp_id"),
        within_txn(c("last_hl20")).alias("hl20_pos"),
        within_txn(c("last_hl22")).alias("hl22_pos"),
        within_txn(c("last_hl23")).alias("hl23_pos"),
        F.when(in_txn & (c("_anchor.pos") >= c("st_pos")) & (c("_anchor.pos") < c("seg_pos")),
               c("_anchor.pos")).alias("anchor_pos"),
        F.when(in_txn & (c("_anchor.pos") >= c("st_pos")) & (c("_anchor.pos") < c("seg_pos")),
               c("_anchor.id")).alias("anchor_id"),
        *[f"last_{t.lower()}" for t in TRACKED],
        "se_before", "ge_before", "iea_before",
        c("_st.st02").alias("open_st02"), c("_gs.gs06").alias("open_gs06"),
        c("_st.txn_set").alias("open_txn_set"),
    )


def interchanges(segs: DataFrame) -> DataFrame:
    """One row per ISA segment with its fifteen named fields, as written."""
    names = ["auth_qualifier", "auth_info", "security_qualifier", "security_info", "sender_qualifier",
             "sender_id", "receiver_qualifier", "receiver_id", "isa_date", "isa_time", "repetition_sep",
             "version", "control_number", "ack_requested", "test_indicator"]
    isa = segs.where(F.col("seg_id") == "ISA")
    return isa.select(
        "path", F.col("seg_pos").alias("isa_pos"),
        *[raw(i + 1).alias(n) for i, n in enumerate(names)],
        date6(raw(9)).alias("interchange_date"),
    )


def functional_groups(labelled: DataFrame) -> DataFrame:
    """One row per GS segment with its eight named fields and its interchange."""
    names = ["functional_id", "app_sender", "app_receiver", "gs_date", "gs_time", "control_number",
             "agency", "version"]
    gs = labelled.where(F.col("seg_id") == "GS")
    return gs.select(
        "path", F.col("seg_pos").alias("gs_pos"), F.col("last_isa").alias("isa_pos"),
        *[raw(i + 1).alias(n) for i, n in enumerate(names)],
        date8(raw(4)).alias("group_date"),
    )


def transactions(labelled: DataFrame) -> DataFrame:
    """One row per ST segment with envelope positions, guide and its BHT header."""
    c = F.col
    bht = F.min_by(c("elements"), F.when(c("seg_id") == "BHT", c("seg_pos")))
    rows = labelled.where(c("st_pos").isNotNull()).groupBy("path", "st_pos").agg(
        F.min_by(c("elements"), F.when(c("seg_id") == "ST", c("seg_pos"))).alias("st"),
        F.min_by(c("last_isa"), F.when(c("seg_id") == "ST", c("seg_pos"))).alias("isa_pos"),
        F.min_by(c("last_gs"), F.when(c("seg_id") == "ST", c("seg_pos"))).alias("gs_pos"),
        F.min_by(c("guide"), F.when(c("seg_id") == "ST", c("seg_pos"))).alias("guide"),
        bht.alias("bht"),
    )
    return rows.select(
        "path", c("st_pos").cast("int").alias("st_pos"), c("isa_pos").cast("int").alias("isa_pos"),
        c("gs_pos").cast("int").alias("gs_pos"),
        F.get(c("st"), 1).alias("txn_set"), F.get(c("st"), 2).alias("control_number"), "guide",
        F.get(c("bht"), 1).alias("bht_purpose"), F.get(c("bht"), 2).alias("bht_kind"),
        F.get(c("bht"), 3).alias("bht_ref"), date8(F.get(c("bht"), 4)).alias("bht_date"),
    )
