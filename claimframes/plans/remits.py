"""Typed tables of 835 remittance transactions: payments, claims, lines, adjustments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import AMOUNT, amount, date8, dtm_date, part, parts_from, quantity, raw
from claimframes.operators.faults import ENVELOPE
from claimframes.plans.decoded import Decoded
from claimframes.plans.gather import any_value, carry, first_seg, g, later_than, q, seg_is

c = F.col


def payments(d: Decoded) -> DataFrame:
    """One row per remittance transaction: payment, trace, payer and payee."""
    s = d.sound_segments("835", tags=("REF",))
    n1_code = carry(raw(1), seg_is("N1"))
    in_pe = (n1_code == "PE") & later_than(c("last_n1"), "last_lx", "st_pos")
    s = s.withColumn("_in_pe", in_pe)
    rows = s.groupBy("path", "st_pos").agg(
        first_seg("ST").alias("st"), first_seg("BPR").alias("bpr"), first_seg("TRN").alias("trn"),
        first_seg("N1", q("PR")).alias("pr"), first_seg("N1", q("PE")).alias("pe"),
        first_seg("REF", q("TJ") & c("_in_pe")).alias("tj"),
        F.count_if(seg_is("CLP")).cast("int").alias("n_claims"),
    )
    return rows.select(
        "path", c("st_pos").cast("int").alias("st_pos"), g("st", 2).alias("control_number"),
        g("bpr", 1).alias("handling"), amount(F.get(c("bpr"), 2)).alias("amount"),
        g("bpr", 3).alias("credit_debit"), g("bpr", 4).alias("method"),
        date8(F.get(c("bpr"), 16)).alias("payment_date"),
        g("trn", 2).alias("trace_number"), g("trn", 3).alias("originator"),
        g("pr", 2).alias("payer_name"), g("pr", 4).alias("payer_id"),
        g("pe", 2).alias("payee_name"), g("pe", 4).alias("payee_npi"), g("tj", 2).alias("payee_tax_id"),
        "n_claims",
    )


def claim_payments(d: Decoded) -> DataFrame:
    """One row per paid, denied or reversed claim (CLP) in a remittance."""
    return remits_with_payment(d).drop("payer_id", "payee_npi", "payment_date")


def remits_with_payment(d: Decoded) -> DataFrame:
    """Claim payments with payer, payee and payment date, gathered in one pass over the segments.

    What stands outside claims makes a row of its own in each transaction, from which its claims take the payment.
    """
    read = (F.when(seg_is("NM1"), q("QC")).when(seg_is("DTM"), q("232")).when(seg_is("N1"), raw(1).isin("PR", "PE")).otherwise(True))
    s = d.sound_segments("835", tags=("BPR", "N1", "NM1", "MOA", "DTM", "SVC"), labelling=(*ENVELOPE, "LX", "CLP"), only=read)

    def first(cond: Column, n: int) -> Column:
        return F.min(F.when(cond, F.struct(c("seg_pos").alias("pos"), raw(n).alias("v"))))

    rows = s.groupBy("path", "st_pos", "clp_pos").agg(
        first(seg_is("BPR"), 16).alias("paid_on"), first(seg_is("N1") & q("PR"), 4).alias("payer"), first(seg_is("N1") & q("PE"), 4).alias("payee"),
        first_seg("CLP").alias("clp"),
        first_seg("NM1", q("QC")).alias("qc"), first_seg("MOA").alias("moa"),
        first_seg("DTM", q("232")).alias("dtm"), F.count_if(seg_is("SVC")).cast("int").alias("n_lines"),
    )
    txn = Window.partitionBy("path", "st_pos")
    rows = rows.withColumns({x: F.min(x).over(txn) for x in ("paid_on", "payer", "payee")}).where(c("clp_pos").isNotNull())
    return rows.select(
        "path", c("clp_pos").cast("int").alias("clp_pos"), c("st_pos").cast("int").alias("st_pos"),
        F.get(c("clp"), 1).alias("claim_id"), g("clp", 2).alias("status"),
        amount(F.get(c("clp"), 3)).alias("charge"), amount(F.get(c("clp"), 4)).alias("paid"),
        amount(F.get(c("clp"), 5)).alias("patient_resp"), g("clp", 6).alias("filing_code"),
        g("clp", 7).alias("payer_claim_id"), g("qc", 9).alias("patient_member_id"),
        g("moa", 3).alias("remark"), dtm_date("dtm").alias("claim_date"), "n_lines",
        F.nullif(c("payer.v"), F.lit("")).alias("payer_id"), F.nullif(c("payee.v"), F.lit("")).alias("payee_npi"), date8(c("paid_on.v")).alias("payment_date"),
    )


def line_payments(d: Decoded) -> DataFrame:
    """One row per paid service line (SVC) in a remittance."""
    s = d.sound_segments("835", tags=("DTM", "AMT")).where(c("svc_pos").isNotNull())
    rows = s.groupBy("path", "svc_pos").agg(
        F.max("clp_pos").alias("clp_pos"), F.max("clp_id").alias("claim_id"), any_value("comp_sep"),
        first_seg("SVC").alias("svc"), first_seg("DTM", q("472")).alias("dtm"),
        first_seg("AMT", q("B6")).alias("amt"),
    )
    svc01 = F.get(c("svc"), 1)
    return rows.select(
        "path", c("svc_pos").cast("int").alias("svc_pos"), c("clp_pos").cast("int").alias("clp_pos"), "claim_id",
        part(svc01, 1).alias("procedure_qualifier"), part(svc01, 2).alias("procedure_code"),
        parts_from(svc01, 3, 6).alias("modifiers"),
        amount(F.get(c("svc"), 2)).alias("charge"), amount(F.get(c("svc"), 3)).alias("paid"),
        quantity(F.get(c("svc"), 5)).alias("units"), dtm_date("dtm").alias("service_date"),
        amount(F.get(c("amt"), 2)).alias("allowed_amount"),
    )


def adjustments(d: Decoded, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per adjustment (reason, amount, quantity) triple of every CAS segment."""
    s = d.sound_segments("835", tags=("CAS",)).where(seg_is("CAS"))
    clp = F.when(c("last_clp") > c("st_pos"), c("last_clp"))
    svc = F.when((c("last_svc") > F.coalesce(clp, F.lit(0))) & clp.isNotNull(), c("last_svc"))
    s = s.select("*", clp.alias("_clp"), svc.alias("_svc"))
    triples = F.transform(
        F.sequence(F.lit(0), F.lit(5)),
        lambda i: F.struct((i + 1).cast("int").alias("triple_no"),
                           F.get(c("elements"), i * 3 + 2).alias("reason"),
                           F.get(c("elements"), i * 3 + 3).alias("amt"),
                           F.get(c("elements"), i * 3 + 4).alias("qty")))
    ex = s.select("path", "seg_pos", "_clp", "_svc", *keep, F.when(c("_clp").isNotNull(), c("clp_id")).alias("claim_id"),
                  F.nullif(raw(1), F.lit("")).alias("group_code"), F.inline(triples))
    return ex.where(F.coalesce(c("reason"), F.lit("")) != "").select(
        "path", c("seg_pos").alias("cas_pos"), "triple_no", c("_clp").cast("int").alias("clp_pos"),
        "claim_id", c("_svc").cast("int").alias("svc_pos"),
        F.when(c("_svc").isNotNull(), F.lit("line")).otherwise(F.lit("claim")).alias("level"),
        "group_code", c("reason").alias("reason_code"), amount(c("amt")).alias("amount"),
        quantity(c("qty")).alias("quantity"), *keep,
    )


def provider_adjustments(d: Decoded) -> DataFrame:
    """Per remittance transaction, the sum of provider-level adjustments (PLB 4, 6, ... 14)."""
    s = d.sound_segments("835", tags=("PLB",)).where(seg_is("PLB"))
    total = None
    for i in (4, 6, 8, 10, 12, 14):
        a = F.coalesce(amount(F.get(c("elements"), i)), F.lit(0).cast(AMOUNT))
        total = a if total is None else total + a
    return s.groupBy("path", "st_pos").agg(F.sum(total).alias("provider_adjustment_total"))
