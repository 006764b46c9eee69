"""Typed tables of 837 claim transactions (professional and institutional).

Every table is gathered from the labelled segments of sound files with a group-by on
(path, scope position); links between levels (claim to billing provider, subscriber and
dependent) are equi-joins on (path, position). Identical files under two paths count
twice, since each path is its own file.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import amount, date8, part, part_or_whole, parts_from, quantity, raw, to_int
from claimframes.operators.faults import ENVELOPE
from claimframes.plans.decoded import Decoded
from claimframes.plans.gather import (any_value, carry, date_range, first_seg, g, later_than, q, seg_is)

PROFESSIONAL = "005010X222"
INSTITUTIONAL = "005010X223"

c = F.col


def _claims(d: Decoded, *guides: str) -> DataFrame:
    """Claims of these guides with their billing provider, subscriber and dependent.

    One pass over the segments gathers a row per claim, and one per level for what stands outside claims.
    These few rows then carry the parties of each level down to the claims after it, in file order.
    """
    # A claim has far more dates and names than are gathered here; those of its lines alone are most of the rest.
    read = F.when(seg_is("DTP"), q("434")).when(seg_is("NM1"), raw(1).isin("85", "IL", "PR", "QC")).otherwise(True)
    s = d.sound_segments("837", tags=("BHT", "NM1", "LX", "DTP", "CL1"), labelling=(*ENVELOPE, "HL", "CLM"), only=read)
    s = s.where(reduce(or_, [c("guide").startswith(x) for x in guides]))
    outside = c("clm_pos").isNull()
    rows = s.groupBy("path", "st_pos", "hl_pos", "clm_pos").agg(
        F.min(F.when(seg_is("BHT"), F.struct(c("seg_pos").alias("pos"), raw(4).alias("date")))).alias("bht"), F.max("guide").alias("guide"), F.max("hl_level").alias("level"),
        first_seg("CLM").alias("clm"), any_value("comp_sep"), F.count_if(seg_is("LX")).cast("int").alias("n_lines"),
        first_seg("DTP", q("434")).alias("dtp434"), first_seg("CL1").alias("cl1"),
        F.max("hl20_pos").alias("hl20_pos"), F.max("hl22_pos").alias("hl22_pos"), F.max("hl23_pos").alias("hl23_pos"),
        first_seg("NM1", q("85")).alias("nm1_85"), first_seg("NM1", q("IL") & outside).alias("nm1_il"),
        first_seg("NM1", q("PR") & outside).alias("nm1_pr"), first_seg("NM1", q("QC") & outside).alias("nm1_qc"))

    rows = rows.withColumn("bht", F.min("bht").over(Window.partitionBy("path", "st_pos")))
    in_order = F.coalesce("clm_pos", "hl_pos", "st_pos")
    level = Window.partitionBy("path", "hl_pos").orderBy(in_order)
    whole = level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("at", F.when(c("hl_pos").isNotNull(), F.struct(
        c("hl_pos").alias("pos"), F.first("nm1_85", True).over(whole).alias("nm1_85"), F.first("nm1_il", True).over(whole).alias("nm1_il"),
        F.first("nm1_pr", True).over(whole).alias("nm1_pr"), F.first("nm1_qc", True).over(whole).alias("nm1_qc"))))
    upto = Window.partitionBy("path").orderBy(in_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(code: str) -> F.Column:
        return F.last(F.when(c("level") == code, c("at")), True).over(upto)

    rows = rows.select("*", latest("20").alias("at20"), latest("22").alias("at22"), latest("23").alias("at23")).where(c("clm_pos").isNotNull())

    def named(code: str, party: str, element: int) -> F.Column:
        return F.when(c(f"at{code}.pos") == c(f"hl{code}_pos"), F.nullif(F.get(c(f"at{code}.{party}"), element), F.lit("")))

    return rows.select(
        "path", "clm_pos", "st_pos", "hl22_pos", "guide", "clm", "comp_sep", "n_lines", "dtp434", "cl1", date8(c("bht.date")).alias("bht_date"),
        named("20", "nm1_85", 9).alias("billing_npi"), named("22", "nm1_il", 9).alias("subscriber_member_id"), named("22", "nm1_pr", 9).alias("payer_id"),
        named("22", "nm1_il", 3).alias("sub_last"), named("22", "nm1_il", 4).alias("sub_first"),
        named("23", "nm1_qc", 3).alias("dep_last"), named("23", "nm1_qc", 4).alias("dep_first"),
        F.coalesce(c("hl23_pos") > F.coalesce(c("hl22_pos"), F.lit(0)), F.lit(False)).alias("patient_is_dependent"))


def institutional_claims(d: Decoded, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per institutional claim with facility, frequency, statement period and parties.

    ``keep`` adds internal columns (such as st_pos) for joins by other tables.
    """
    out = _claims(d, INSTITUTIONAL)
    clm05 = F.get(c("clm"), 5)
    start, end = date_range(F.get(c("dtp434"), 2), F.get(c("dtp434"), 3))
    return out.select(
        "path", c("clm_pos").cast("int").alias("clm_pos"), g("clm", 1).alias("claim_id"),
        amount(F.get(c("clm"), 2)).alias("charge"),
        part(clm05, 1).alias("facility_code"), part(clm05, 2).alias("facility_qualifier"),
        part(clm05, 3).alias("frequency_code"),
        "billing_npi", "subscriber_member_id", "patient_is_dependent", "payer_id",
        c("n_lines").cast("int").alias("n_lines"),
        start.alias("statement_start"), end.alias("statement_end"),
        g("cl1", 1).alias("admission_type"), g("cl1", 2).alias("admission_source"),
        g("cl1", 3).alias("patient_status"), *keep,
    )


def professional_claims(d: Decoded, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per professional claim, under a subscriber or a dependent (``keep`` as above)."""
    out = _claims(d, PROFESSIONAL)
    clm05 = F.get(c("clm"), 5)
    dep = c("patient_is_dependent")
    return out.select(
        "path", c("clm_pos").cast("int").alias("clm_pos"), g("clm", 1).alias("claim_id"),
        amount(F.get(c("clm"), 2)).alias("charge"),
        part(clm05, 1).alias("place_of_service"), part(clm05, 2).alias("facility_qualifier"),
        part(clm05, 3).alias("frequency_code"),
        g("clm", 6).alias("signature"), g("clm", 7).alias("assignment"),
        "billing_npi", "subscriber_member_id", "patient_is_dependent", "payer_id",
        c("n_lines").cast("int").alias("n_lines"),
        F.when(dep, c("dep_last")).otherwise(c("sub_last")).alias("patient_last_name"),
        F.when(dep, c("dep_first")).otherwise(c("sub_first")).alias("patient_first_name"), *keep,
    )


def _line_rows(d: Decoded, guide: str, service_tag: str) -> DataFrame:
    s = d.sound_segments("837", tags=(service_tag, "DTP", "NTE")).where(c("guide").startswith(guide) & c("lx_pos").isNotNull())
    return s.groupBy("path", "lx_pos").agg(
        F.max("clm_pos").alias("clm_pos"), F.max("clm_id").alias("claim_id"), any_value("comp_sep"),
        first_seg("LX").alias("lx"), first_seg(service_tag).alias("sv"),
        first_seg("DTP", q("472")).alias("dtp"), first_seg("NTE").alias("nte"),
    )


def institutional_lines(d: Decoded) -> DataFrame:
    """All service lines of institutional claims with their claim (one row per LX)."""
    lines = _line_rows(d, INSTITUTIONAL, "SV2")
    sv = c("sv")
    return lines.select(
        "path", c("lx_pos").cast("int").alias("lx_pos"), c("clm_pos").cast("int").alias("clm_pos"),
        "claim_id", to_int(F.get(c("lx"), 1)).alias("line_no"),
        g("sv", 1).alias("revenue_code"), part_or_whole(F.get(sv, 2), 2).alias("procedure_code"),
        amount(F.get(sv, 3)).alias("charge"), g("sv", 4).alias("unit_basis"),
        quantity(F.get(sv, 5)).alias("units"), date8(F.get(c("dtp"), 3)).alias("service_date"),
    )


def professional_lines(d: Decoded) -> DataFrame:
    """One row per service line of a professional claim."""
    lines = _line_rows(d, PROFESSIONAL, "SV1")
    sv = c("sv")
    sv101 = F.get(sv, 1)
    sv107 = F.get(sv, 7)
    pointers = F.transform(F.filter(F.split(F.coalesce(sv107, F.lit("")), F.concat(F.lit("\\Q"), c("comp_sep"),
                                                                                 F.lit("\\E")), -1),
                                    lambda x: x != F.lit("")),
                           lambda x: x.try_cast("int"))
    return lines.select(
        "path", c("lx_pos").cast("int").alias("lx_pos"), c("clm_pos").cast("int").alias("clm_pos"),
        "claim_id", to_int(F.get(c("lx"), 1)).alias("line_no"),
        part(sv101, 1).alias("procedure_qualifier"), part(sv101, 2).alias("procedure_code"),
        F.when(sv.isNotNull(), parts_from(sv101, 3, 6)).alias("modifiers"),
        amount(F.get(sv, 2)).alias("charge"), g("sv", 3).alias("unit_basis"),
        quantity(F.get(sv, 4)).alias("units"),
        F.when(sv.isNotNull(), pointers).alias("diagnosis_pointers"),
        date8(F.get(c("dtp"), 3)).alias("service_date"), g("nte", 2).alias("note"),
    )


def billing_providers(d: Decoded) -> DataFrame:
    """One row per billing provider level (HL 20) of a claim transaction."""
    s = d.sound_segments("837", tags=("N3", "N4", "REF", "PRV")).where(c("hl_level") == "20")
    after_85 = carry(raw(1), seg_is("NM1")) == F.lit("85")
    s = s.withColumn("_after_85", after_85)
    rows = s.groupBy("path", "hl_pos").agg(
        F.max("st_pos").alias("st_pos"), first_seg("HL").alias("hl"),
        first_seg("NM1", q("85")).alias("nm1"),
        first_seg("N3", c("_after_85")).alias("n3"), first_seg("N4", c("_after_85")).alias("n4"),
        first_seg("REF", q("EI")).alias("ref"), first_seg("PRV").alias("prv"),
        first_seg("NM1", q("87")).alias("nm1_87"),
    )
    return rows.select(
        "path", c("hl_pos").cast("int").alias("hl_pos"), c("st_pos").cast("int").alias("st_pos"),
        g("hl", 1).alias("hl_id"), g("nm1", 9).alias("npi"), g("nm1", 3).alias("name"),
        g("n3", 1).alias("address"), g("n4", 1).alias("city"), g("n4", 2).alias("state"),
        g("n4", 3).alias("postal_code"), g("ref", 2).alias("tax_id"), g("prv", 3).alias("taxonomy"),
        g("nm1_87", 3).alias("pay_to_name"),
    )


def _person_level(d: Decoded, level: str, person: str) -> DataFrame:
    """Rows of one HL level outside claims, with the DMG that follows the person's NM1."""
    s = d.sound_segments("837", tags=("PAT", "DMG")).where((c("hl_level") == level) & c("clm_pos").isNull())
    s = s.withColumn("_after_person", carry(raw(1), seg_is("NM1")) == F.lit(person))
    return s.groupBy("path", "hl_pos").agg(
        F.max("st_pos").alias("st_pos"), first_seg("HL").alias("hl"), first_seg("SBR").alias("sbr"),
        first_seg("PAT").alias("pat"),
        first_seg("NM1", q(person)).alias("person"), first_seg("NM1", q("PR")).alias("payer"),
        first_seg("DMG", c("_after_person")).alias("dmg"),
    )


def subscribers(d: Decoded) -> DataFrame:
    """One row per subscriber level (HL 22): coverage, member and payer, outside the claims."""
    rows = _person_level(d, "22", "IL")
    return rows.select(
        "path", c("hl_pos").cast("int").alias("hl_pos"), c("st_pos").cast("int").alias("st_pos"),
        g("hl", 1).alias("hl_id"), g("hl", 2).alias("parent_hl_id"),
        F.coalesce(F.get(c("hl"), 4) == "1", F.lit(False)).alias("has_dependents"),
        g("sbr", 1).alias("payer_responsibility"), g("sbr", 2).alias("relationship"),
        g("sbr", 3).alias("group_number"), g("sbr", 9).alias("filing_code"),
        g("person", 9).alias("member_id"), g("person", 3).alias("last_name"), g("person", 4).alias("first_name"),
        date8(F.get(c("dmg"), 2)).alias("birth_date"), g("dmg", 3).alias("gender"),
        g("payer", 3).alias("payer_name"), g("payer", 9).alias("payer_id"),
    )


def dependents(d: Decoded) -> DataFrame:
    """One row per dependent patient level (HL 23), linked to its subscriber."""
    rows = _person_level(d, "23", "QC")
    tree = d.hl_links.select("path", "hl_pos", c("parent_pos").alias("subscriber_hl_pos"))
    subs = subscribers(d).select("path", c("hl_pos").alias("subscriber_hl_pos"),
                                 c("member_id").alias("subscriber_member_id"))
    out = rows.join(tree, ["path", "hl_pos"], "left").join(subs, ["path", "subscriber_hl_pos"], "left")
    return out.select(
        "path", c("hl_pos").cast("int").alias("hl_pos"), c("st_pos").cast("int").alias("st_pos"),
        g("hl", 1).alias("hl_id"), g("pat", 1).alias("relationship"),
        g("person", 3).alias("last_name"), g("person", 4).alias("first_name"),
        date8(F.get(c("dmg"), 2)).alias("birth_date"), g("dmg", 3).alias("gender"),
        c("subscriber_hl_pos").cast("int").alias("subscriber_hl_pos"), "subscriber_member_id",
    )


def _owner_pos() -> F.Column:
    """The claim (837) or hierarchical level (278) a segment belongs to."""
    def in_txn(col: str) -> F.Column:
        return F.when(c(col) > c("st_pos"), c(col))

    return F.when(c("txn_set") == "837", in_txn("last_clm")).when(c("txn_set") == "278", in_txn("last_hl"))


def health_codes(d: Decoded) -> DataFrame:
    """One row per non-empty HI element in claim and review transactions."""
    s = d.sound_segments("837", "278", tags=("HI",)).where(seg_is("HI"))
    ex = s.select("path", "seg_pos", "txn_set", "comp_sep", _owner_pos().alias("owner_pos"),
                  F.posexplode("elements").alias("el_pos", "value"))
    ex = ex.where((c("el_pos").between(1, 12)) & (c("value") != ""))
    v = c("value")
    return ex.select(
        "path", c("seg_pos").alias("hi_pos"), c("el_pos").cast("int").alias("el_pos"), "txn_set",
        c("owner_pos").cast("int").alias("owner_pos"),
        part(v, 1).alias("qualifier"), part(v, 2).alias("code"),
        F.when(part(v, 3) == "D8", date8(part(v, 4))).alias("code_date"),
        amount(part(v, 5)).alias("amount"),
    )


def line_drugs(d: Decoded) -> DataFrame:
    """One row per drug identification (LIN) on a claim line."""
    s = d.sound_segments("837", tags=("CTP", "REF"))
    lin_pos = F.when(later_than(c("last_lin"), "last_lx", "last_svd", "last_lq", "last_nm1", "last_clm",
                                "last_hl", "st_pos"), c("last_lin"))
    s = s.withColumn("lin_pos", lin_pos).withColumn(
        "lx01", carry(raw(1), seg_is("LX"))).withColumn("clm01", carry(raw(1), seg_is("CLM")))
    rows = s.where(c("lin_pos").isNotNull()).groupBy("path", "lin_pos").agg(
        first_seg("LIN").alias("lin"), first_seg("CTP").alias("ctp"), first_seg("REF", q("XZ")).alias("ref"),
        F.min_by(c("last_clm"), F.when(seg_is("LIN"), c("seg_pos"))).alias("clm_pos"),
        F.min_by(c("clm01"), F.when(seg_is("LIN"), c("seg_pos"))).alias("claim_id"),
        F.min_by(c("lx01"), F.when(seg_is("LIN"), c("seg_pos"))).alias("lx01"),
        F.min_by(c("st_pos"), F.when(seg_is("LIN"), c("seg_pos"))).alias("st_pos"),
        any_value("comp_sep"),
    )
    return rows.select(
        "path", c("lin_pos").cast("int").alias("lin_pos"),
        F.when(c("clm_pos") > c("st_pos"), c("clm_pos")).cast("int").alias("clm_pos"),
        F.when(c("clm_pos") > c("st_pos"), c("claim_id")).alias("claim_id"),
        to_int(c("lx01")).alias("line_no"),
        g("lin", 2).alias("product_qualifier"), g("lin", 3).alias("product_code"),
        quantity(F.get(c("ctp"), 4)).alias("quantity"), part(F.get(c("ctp"), 5), 1).alias("unit"),
        g("ref", 2).alias("prescription_number"),
    )


def claim_providers(d: Decoded) -> DataFrame:
    """One row per provider or place named on a claim or a line (other coverage excluded)."""
    s = d.sound_segments("837", tags=("PRV",)).where(c("clm_pos").isNotNull())
    other_cov = later_than(c("last_sbr"), "clm_pos", "last_lx")
    nm1_scope = F.when(later_than(c("last_nm1"), "last_lx", "last_sbr", "last_clm", "last_hl", "st_pos"),
                       c("last_nm1"))
    s = s.withColumn("nm1_pos", nm1_scope).withColumn("_other", other_cov)
    rows = s.where(c("nm1_pos").isNotNull()).groupBy("path", "nm1_pos").agg(
        first_seg("NM1").alias("nm1"), first_seg("PRV").alias("prv"),
        F.min_by(c("clm_pos"), F.when(seg_is("NM1"), c("seg_pos"))).alias("clm_pos"),
        F.min_by(c("clm_id"), F.when(seg_is("NM1"), c("seg_pos"))).alias("claim_id"),
        F.min_by(c("lx_pos"), F.when(seg_is("NM1"), c("seg_pos"))).alias("lx_pos"),
        F.max(F.when(seg_is("NM1"), c("_other"))).alias("other"),
    )
    rows = rows.where(c("nm1").isNotNull() & ~c("other"))
    return rows.select(
        "path", c("nm1_pos").cast("int").alias("nm1_pos"), c("clm_pos").cast("int").alias("clm_pos"),
        "claim_id", c("lx_pos").cast("int").alias("lx_pos"),
        g("nm1", 1).alias("role"), g("nm1", 3).alias("name"), g("nm1", 4).alias("first_name"),
        g("nm1", 8).alias("id_qualifier"), g("nm1", 9).alias("id_value"), g("prv", 3).alias("taxonomy"),
    )


def other_coverage(d: Decoded) -> DataFrame:
    """One row per other payer on a claim (an SBR inside the claim)."""
    s = d.sound_segments("837", tags=("OI",)).where(c("clm_pos").isNotNull())
    sbr_pos = F.when(later_than(c("last_sbr"), "clm_pos", "last_lx"), c("last_sbr"))
    rows = s.withColumn("sbr_pos", sbr_pos).where(c("sbr_pos").isNotNull()).groupBy("path", "sbr_pos").agg(
        F.max("clm_pos").alias("clm_pos"), F.max("clm_id").alias("claim_id"),
        first_seg("SBR").alias("sbr"), first_seg("OI").alias("oi"),
        first_seg("NM1", q("IL")).alias("il"), first_seg("NM1", q("PR")).alias("pr"),
    )
    return rows.select(
        "path", c("sbr_pos").cast("int").alias("sbr_pos"), c("clm_pos").cast("int").alias("clm_pos"), "claim_id",
        g("sbr", 1).alias("payer_responsibility"), g("sbr", 2).alias("relationship"),
        g("sbr", 9).alias("filing_code"), g("oi", 3).alias("benefits_assigned"), g("oi", 6).alias("release_code"),
        g("il", 9).alias("other_member_id"), g("il", 3).alias("other_last_name"),
        g("pr", 3).alias("other_payer_name"), g("pr", 9).alias("other_payer_id"),
    )


def repricing(d: Decoded) -> DataFrame:
    """One row per repricing (HCP) segment on a claim or a line."""
    s = d.sound_segments("837", tags=("HCP",)).where(seg_is("HCP") & c("clm_pos").isNotNull())
    return s.select(
        "path", c("seg_pos").alias("hcp_pos"), c("clm_pos").cast("int").alias("clm_pos"),
        c("clm_id").alias("claim_id"), c("lx_pos").cast("int").alias("lx_pos"),
        F.when(c("lx_pos").isNotNull(), F.lit("line")).otherwise(F.lit("claim")).alias("level"),
        F.nullif(raw(1), F.lit("")).alias("pricing_method"), amount(raw(2)).alias("allowed_amount"),
        amount(raw(3)).alias("saving"),
    )


CERTIFICATION_SEGMENTS = ("CR1", "CR2", "CR3", "CR6", "CRC", "PWK", "MEA")


def certifications(d: Decoded) -> DataFrame:
    """One row per populated element of certification and attachment segments."""
    s = d.sound_segments("837", "278", tags=CERTIFICATION_SEGMENTS).where(c("seg_id").isin(*CERTIFICATION_SEGMENTS))
    owner = _owner_pos()
    lx = F.when((c("txn_set") == "837") & (c("last_lx") > owner), c("last_lx"))
    ex = s.select("path", "seg_pos", "seg_id", "txn_set", owner.alias("owner_pos"), lx.alias("lx_pos"),
                  F.posexplode("elements").alias("el_pos", "value"))
    return ex.where((c("el_pos") >= 1) & (c("value") != "")).select(
        "path", "seg_pos", c("el_pos").cast("int").alias("el_pos"), "seg_id", "value", "txn_set",
        c("owner_pos").cast("int").alias("owner_pos"), c("lx_pos").cast("int").alias("lx_pos"))


def _cas_total(elements: str = "elements") -> F.Column:
    amounts = [F.coalesce(amount(F.get(c(elements), i)), F.lit(0).cast("decimal(18,2)")) for i in (3, 6, 9, 12, 15, 18)]
    total = amounts[0]
    for a in amounts[1:]:
        total = total + a
    return total


def line_adjudications(d: Decoded) -> DataFrame:
    """One row per earlier payer's line adjudication (SVD) on a claim line."""
    s = d.sound_segments("837", tags=("DTP", "CAS"))
    svd_pos = F.when(later_than(c("last_svd"), "last_lx", "last_lq", "last_lin", "last_clm", "last_hl",
                                "st_pos"), c("last_svd"))
    s = s.withColumn("svd_pos", svd_pos).withColumn("lx01", carry(raw(1), seg_is("LX"))) \
        .withColumn("clm01", carry(raw(1), seg_is("CLM")))
    at_svd = F.when(seg_is("SVD"), c("seg_pos"))
    rows = s.where(c("svd_pos").isNotNull()).groupBy("path", "svd_pos").agg(
        first_seg("SVD").alias("svd"), first_seg("DTP", q("573")).alias("dtp"),
        F.sum(F.when(seg_is("CAS"), _cas_total())).alias("cas_sum"),
        F.count_if(seg_is("CAS")).alias("n_cas"),
        F.min_by(c("last_clm"), at_svd).alias("clm_pos"), F.min_by(c("clm01"), at_svd).alias("claim_id"),
        F.min_by(c("lx01"), at_svd).alias("lx01"), F.min_by(c("st_pos"), at_svd).alias("st_pos"),
        any_value("comp_sep"),
    )
    in_txn = c("clm_pos") > c("st_pos")
    return rows.select(
        "path", c("svd_pos").cast("int").alias("svd_pos"),
        F.when(in_txn, c("clm_pos")).cast("int").alias("clm_pos"), F.when(in_txn, c("claim_id")).alias("claim_id"),
        to_int(c("lx01")).alias("line_no"), g("svd", 1).alias("other_payer_id"),
        amount(F.get(c("svd"), 2)).alias("paid_amount"), part(F.get(c("svd"), 3), 2).alias("procedure_code"),
        quantity(F.get(c("svd"), 5)).alias("paid_units"), date8(F.get(c("dtp"), 3)).alias("adjudication_date"),
        F.when(c("n_cas") > 0, c("cas_sum")).cast("decimal(18,2)").alias("adjustment_total"),
    )


def line_form_answers(d: Decoded) -> DataFrame:
    """One row per supporting-documentation answer (FRM) under its form (LQ)."""
    s = d.sound_segments("837", tags=("FRM",)).where(c("seg_id").isin("CLM", "LX", "LQ", "FRM", "HL", "ST"))
    lq = carry(F.struct(raw(1).alias("q"), raw(2).alias("id"), c("seg_pos").alias("pos")), seg_is("LQ"))
    s = s.select("*", carry(raw(1), seg_is("LX")).alias("lx01"), carry(raw(1), seg_is("CLM")).alias("clm01"),
                 lq.alias("lq"))
    frm = s.where(seg_is("FRM"))
    in_txn = c("last_clm") > c("st_pos")
    lq_ok = c("lq.pos") > F.coalesce(c("last_lx"), F.lit(0))
    return frm.select(
        "path", c("seg_pos").alias("frm_pos"), F.when(in_txn, c("last_clm")).cast("int").alias("clm_pos"),
        F.when(in_txn, c("clm01")).alias("claim_id"), to_int(c("lx01")).alias("line_no"),
        F.when(lq_ok, F.nullif(c("lq.q"), F.lit(""))).alias("form_qualifier"),
        F.when(lq_ok, F.nullif(c("lq.id"), F.lit(""))).alias("form_id"),
        F.nullif(raw(1), F.lit("")).alias("question"), F.nullif(raw(2), F.lit("")).alias("answer_flag"),
        F.nullif(raw(3), F.lit("")).alias("answer_text"), date8(raw(4)).alias("answer_date"),
        quantity(raw(5)).alias("answer_percent"),
    )


CLAIM_COLUMNS = ("path", "clm_pos", "claim_id", "charge", "frequency_code", "billing_npi", "subscriber_member_id",
                 "payer_id", "n_lines", "st_pos")


def all_claims(d: Decoded, keep: tuple[str, ...] = ()) -> DataFrame:
    """Professional and institutional claims together, with kind and transaction position (``keep`` as above)."""
    out = _claims(d, PROFESSIONAL, INSTITUTIONAL)
    out = out.withColumns({
        "clm_pos": c("clm_pos").cast("int"), "claim_id": g("clm", 1), "charge": amount(F.get(c("clm"), 2)), "frequency_code": part(F.get(c("clm"), 5), 3),
        "kind": F.when(c("guide").startswith(PROFESSIONAL), F.lit("professional")).otherwise(F.lit("institutional"))})
    return out.select(*CLAIM_COLUMNS, *keep, "kind")


def all_lines(d: Decoded) -> DataFrame:
    """Professional and institutional service lines together: path, clm_pos, procedure, charge."""
    is_professional = c("guide").startswith(PROFESSIONAL)
    s = d.sound_segments("837", tags=("SV1", "SV2")).where(c("lx_pos").isNotNull() & (is_professional | c("guide").startswith(INSTITUTIONAL)))
    rows = s.groupBy("path", "lx_pos").agg(F.max("clm_pos").alias("clm_pos"), F.max("clm_id").alias("claim_id"), any_value("comp_sep"),
                                           F.max("guide").alias("guide"), first_seg("SV1").alias("sv1"), first_seg("SV2").alias("sv2"))
    return rows.select(
        "path", c("clm_pos").cast("int").alias("clm_pos"), c("lx_pos").cast("int").alias("lx_pos"), "claim_id",
        F.when(is_professional, part(F.get(c("sv1"), 1), 2)).otherwise(part_or_whole(F.get(c("sv2"), 2), 2)).alias("procedure_code"),
        amount(F.when(is_professional, F.get(c("sv1"), 2)).otherwise(F.get(c("sv2"), 3))).alias("charge"))
