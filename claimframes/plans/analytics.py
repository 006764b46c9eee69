"""Checks and reports across claims, remittances, acknowledgments and reviews.

Joins between claims and remittances go through pre-aggregated sides keyed by the match
key, so a claim id that recurs many times (short ids such as '7') never multiplies rows:
each claim meets at most one summary row of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import AMOUNT, date8, hhmmss
from claimframes.plans import acks, claims, remits
from claimframes.plans.common import ancestors
from claimframes.plans.decoded import Decoded
from claimframes.plans.gather import first_seg, g
from claimframes.plans.reviews import review_events, review_services

c = F.col


def _zero():
    return F.lit(0).cast(AMOUNT)


def _money_sum(col: str):
    return F.coalesce(F.sum(c(col)), _zero()).cast(AMOUNT)


def _zero_if_null(col: str):
    return F.coalesce(c(col), _zero()).cast(AMOUNT).alias(col)


def _month(col: str):
    return F.trunc(c(col), "month")


def remit_balance(d: Decoded) -> DataFrame:
    """Per remittance: payment vs claims paid less provider adjustments; charges less paid vs adjustments."""
    pay = remits.payments(d).select("path", "st_pos", c("amount").alias("payment_amount"))
    clm = remits.claim_payments(d).groupBy("path", "st_pos").agg(
        _money_sum("paid").alias("claim_paid_total"), _money_sum("charge").alias("claim_charge_total"))
    adj = remits.adjustments(d, keep=("st_pos",)).groupBy("path", "st_pos").agg(
        _money_sum("amount").alias("adjustment_total"))
    plb = remits.provider_adjustments(d)
    out = pay.join(clm, ["path", "st_pos"], "left").join(adj, ["path", "st_pos"], "left") \
        .join(plb, ["path", "st_pos"], "left")
    out = out.select("path", "st_pos", "payment_amount", _zero_if_null("claim_paid_total"),
                     _zero_if_null("claim_charge_total"), _zero_if_null("adjustment_total"),
                     _zero_if_null("provider_adjustment_total"))
    return out.select(
        "*",
        (c("payment_amount") == (c("claim_paid_total") - c("provider_adjustment_total"))).alias("payment_balanced"),
        ((c("claim_charge_total") - c("claim_paid_total")) == c("adjustment_total")).alias("claims_balanced"),
    )


def claim_balance(d: Decoded) -> DataFrame:
    """Per submitted claim: claim charge against the sum of its line charges."""
    lines = claims.all_lines(d).groupBy("path", "clm_pos").agg(
        _money_sum("charge").alias("line_total"), F.count(F.lit(1)).cast("int").alias("n_lines"))
    out = claims.all_claims(d).select("path", "clm_pos", "claim_id", "kind", c("charge").alias("claim_charge")) \
        .join(lines, ["path", "clm_pos"], "left")
    return out.select(
        "path", "clm_pos", "claim_id", "kind", "claim_charge", _zero_if_null("line_total"),
        F.coalesce(c("n_lines"), F.lit(0)).cast("int").alias("n_lines"),
    ).withColumn("balanced", c("claim_charge") == c("line_total"))


def _adjustments_with_payer(d: Decoded) -> DataFrame:
    pay = remits.payments(d).select("path", "st_pos", "payer_id")
    return remits.adjustments(d, keep=("st_pos",)).join(pay, ["path", "st_pos"], "left")


def adjustment_reason_trend(d: Decoded) -> DataFrame:
    """Monthly adjustment totals per payer, group code and reason code, by payment month.

    Following one reason code month by month shows a payer's denial reasons shifting. Each
    adjustment takes the payment date of its remittance; the sums are partial per task
    before the one shuffle on the report keys.
    """
    pay = remits.payments(d).select("path", "st_pos", "payer_id", "payment_date")
    adj = remits.adjustments(d, keep=("st_pos",)).join(pay, ["path", "st_pos"], "left")
    out = adj.groupBy("payer_id", _month("payment_date").alias("month"), "group_code", "reason_code").agg(
        F.sum("amount").cast(AMOUNT).alias("total_amount"), F.count(F.lit(1)).alias("n_adjustments"),
        F.count_distinct("path", "clp_pos").alias("n_claims"))
    return out.select("payer_id", "month", "group_code", "reason_code", "total_amount", "n_adjustments",
                      "n_claims")


def adjustment_rollup(d: Decoded) -> DataFrame:
    """Adjustment totals by payer, group and reason, with subtotals and a grand total."""
    adj = _adjustments_with_payer(d).withColumn("claim_key", F.struct("path", "clp_pos"))
    rolled = adj.rollup("payer_id", "group_code", "reason_code").agg(
        F.grouping_id().alias("gid"),
        F.sum("amount").cast(AMOUNT).alias("total_amount"),
        F.count(F.lit(1)).alias("n_adjustments"),
        F.count_distinct(F.when(c("clp_pos").isNotNull(), c("claim_key"))).alias("n_claims"),
    )
    level = F.when(c("gid") == 0, 3).when(c("gid") == 1, 2).when(c("gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "payer_id", "group_code", "reason_code",
                         "total_amount", "n_adjustments", "n_claims")


def _remit_summary(d: Decoded) -> DataFrame:
    """Remittance claims summarised per (claim id, payee NPI), the key a claim matches on."""
    r = remits.remits_with_payment(d).where(c("claim_id").isNotNull() & c("payee_npi").isNotNull())
    return r.groupBy(c("claim_id"), c("payee_npi").alias("billing_npi")).agg(
        F.count(F.lit(1)).alias("n_remits"), F.sum("paid").cast(AMOUNT).alias("paid_total"),
        F.max("payment_date").alias("last_payment_date"),
        F.bool_and(F.coalesce(c("status") == "4", F.lit(False))).alias("all_denied"))


def claim_remit_match(d: Decoded, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each submitted claim with the remittance claims that answer it, and its outcome (``keep`` adds columns of the claim)."""
    cl = claims.all_claims(d, keep=("bht_date",)).select("path", "clm_pos", "claim_id", "billing_npi", "charge", *keep)
    out = cl.join(_remit_summary(d), ["claim_id", "billing_npi"], "left")
    outcome = (F.when(c("n_remits").isNull(), F.lit("unmatched"))
               .when(c("all_denied"), F.lit("denied")).otherwise(F.lit("paid")))
    return out.select("path", "clm_pos", "claim_id", "billing_npi", "charge",
                      F.coalesce(c("n_remits"), F.lit(0)).cast("bigint").alias("n_remits"), "paid_total",
                      "last_payment_date", outcome.alias("outcome"), *keep)


def provider_denial_rate(d: Decoded) -> DataFrame:
    """Per billing provider: submitted claims, those remitted, those denied, and the denied charge.

    Built on the claim match, so a claim counts as denied when every remittance that
    answers it denies it, and claims without a remittance stay out of the rate.
    """
    m = claim_remit_match(d)
    remitted = c("outcome") != "unmatched"
    denied = c("outcome") == "denied"
    out = m.groupBy("billing_npi").agg(
        F.count(F.lit(1)).alias("n_submitted"), F.count_if(remitted).alias("n_remitted"),
        F.count_if(denied).alias("n_denied"),
        F.coalesce(F.sum(F.when(denied, c("charge"))), _zero()).cast(AMOUNT).alias("denied_charge"))
    rate = F.when(c("n_remitted") > 0, c("n_denied") / c("n_remitted")).cast("double")
    return out.select("billing_npi", "n_submitted", "n_remitted", "n_denied", rate.alias("denial_rate"),
                      "denied_charge")


# Claim status categories that mean the claim was rejected at acknowledgment: returned as
# unprocessable, rejected for missing information, for invalid information, and for a
# relational field in error.
REJECTED_CATEGORIES = ("A3", "A6", "A7", "A8")


def ack_rejection_reasons(d: Decoded) -> DataFrame:
    """Claims rejected in claim acknowledgments, per trading partner, week, category and code.

    The partner is the one the acknowledgment file was received from; the week is the
    Monday of the status date. Counts are partial per task before the shuffle on the
    report keys, so a partner sending most of the files does not gather its rows.
    """
    rejected = acks.ack_claims(d).where(c("status_category").isin(*REJECTED_CATEGORIES))
    partner = d.inbound.select("path", "partner_id")
    out = rejected.join(partner, "path", "left").groupBy(
        "partner_id", F.date_trunc("week", c("status_date")).cast("date").alias("week"),
        "status_category", "status_code").agg(
        F.count(F.lit(1)).alias("n_rejected"), _money_sum("charge").alias("rejected_charge"))
    return out.select("partner_id", "week", "status_category", "status_code", "n_rejected", "rejected_charge")


def unmatched_remittances(d: Decoded) -> DataFrame:
    """Remittance claims that answer no submitted claim: the reverse side of the claim match.

    A remittance claim matches when some submitted claim has its claim id and its payee
    NPI as billing NPI. The submitted side is reduced to its distinct keys before the
    join, so a key repeated on many claims is still one row on that side. Remittances
    without a claim id or payee NPI cannot match and are reported with that reason.
    """
    submitted = claims.all_claims(d).where(c("claim_id").isNotNull() & c("billing_npi").isNotNull()) \
        .select("claim_id", c("billing_npi").alias("payee_npi")).distinct().withColumn("answers", F.lit(True))
    out = remits.remits_with_payment(d).join(submitted, ["claim_id", "payee_npi"], "left").where(c("answers").isNull())
    reason = (F.when(c("claim_id").isNull(), F.lit("no claim id")).when(c("payee_npi").isNull(), F.lit("no payee NPI"))
              .otherwise(F.lit("no submitted claim")))
    return out.select("path", "clp_pos", "claim_id", "payer_id", "payee_npi", "status", "charge", "paid", "payment_date",
                      reason.alias("reason"))


def claim_status_history(d: Decoded) -> DataFrame:
    """Each claim's events (submitted, acknowledged, adjudicated) numbered in order."""
    submitted = claims.all_claims(d, keep=("bht_date",)).select(
        "path", c("clm_pos").alias("seg_pos"), F.lit("submitted").alias("event"), "claim_id",
        c("billing_npi").alias("npi"), c("bht_date").alias("event_date"), c("frequency_code").alias("status"))
    providers = d.sound_segments("277").where(c("hl_level") == "19").groupBy("path", "hl_pos").agg(
        first_seg("NM1", F.get(c("elements"), 1) == "85").alias("nm1"))
    anc19 = ancestors(d, "277").where(c("anc_level") == "19").join(
        providers.withColumnRenamed("hl_pos", "anc_pos"), ["path", "anc_pos"]) \
        .groupBy("path", "hl_pos").agg(F.min_by(g("nm1", 9), c("steps_up")).alias("npi"))
    acked = acks.ack_claims(d).join(anc19, ["path", "hl_pos"], "left").select(
        "path", c("stc_pos").alias("seg_pos"), F.lit("acknowledged").alias("event"), "claim_id", "npi",
        c("status_date").alias("event_date"),
        F.concat_ws(":", c("status_category"), c("status_code")).alias("status"))
    adjudicated = remits.remits_with_payment(d).select(
        "path", c("clp_pos").alias("seg_pos"), F.lit("adjudicated").alias("event"), "claim_id",
        c("payee_npi").alias("npi"), c("payment_date").alias("event_date"), "status")
    events = submitted.unionByName(acked).unionByName(adjudicated)
    rank = F.when(c("event") == "submitted", 0).when(c("event") == "acknowledged", 1).otherwise(2)
    w = Window.partitionBy("claim_id", "npi").orderBy(c("event_date").asc_nulls_last(), rank, "path", "seg_pos")
    return events.withColumn("event_no", F.row_number().over(w).cast("int")).select(
        "path", c("seg_pos").cast("int").alias("seg_pos"), "event", "claim_id", "npi", "event_date", "status",
        "event_no")


def denial_rate_by_payer(d: Decoded) -> DataFrame:
    """Share of remitted claims denied per payer and payment month, with the denied charge."""
    r = remits.remits_with_payment(d).withColumn("denied", F.coalesce(c("status") == "4", F.lit(False)))
    out = r.groupBy("payer_id", _month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_claims"), F.count_if(c("denied")).alias("n_denied"),
        F.coalesce(F.sum(F.when(c("denied"), c("charge"))), _zero()).cast(AMOUNT).alias("denied_charge"))
    return out.select("payer_id", "month", "n_claims", "n_denied",
                      (c("n_denied") / c("n_claims")).cast("double").alias("denial_rate"), "denied_charge")


def top_denial_reasons(d: Decoded) -> DataFrame:
    """Per payer, the five adjustment group and reason codes with the largest total amount."""
    totals = _adjustments_with_payer(d).groupBy("payer_id", "group_code", "reason_code").agg(
        F.sum("amount").cast(AMOUNT).alias("total_amount"), F.count(F.lit(1)).alias("n_adjustments"))
    w = Window.partitionBy("payer_id").orderBy(c("total_amount").desc_nulls_last(), c("group_code").asc_nulls_first(),
                                               c("reason_code").asc_nulls_first())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(c("rank") <= 5).select("payer_id", "rank", "group_code", "reason_code", "total_amount",
                                               "n_adjustments")


def payer_payment_summary(d: Decoded) -> DataFrame:
    """Payments, claims, charges, paid amounts and patient shares per payer and payment month."""
    per_txn = remits.claim_payments(d).groupBy("path", "st_pos").agg(
        F.count(F.lit(1)).alias("txn_claims"), F.sum("charge").alias("charge"), F.sum("paid").alias("paid"),
        F.sum("patient_resp").alias("patient_resp"))
    p = remits.payments(d).select("path", "st_pos", "payer_id", "payment_date", "amount") \
        .join(per_txn, ["path", "st_pos"], "left")
    return p.groupBy("payer_id", _month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_payments"), _money_sum("amount").alias("total_payment"),
        F.coalesce(F.sum("txn_claims"), F.lit(0)).cast("bigint").alias("n_claims"),
        _money_sum("charge").alias("total_charge"), _money_sum("paid").alias("total_paid"),
        _money_sum("patient_resp").alias("total_patient_resp"))


def provider_payment_summary(d: Decoded) -> DataFrame:
    """Claims, charges, payments and denials per paid provider and payment month."""
    r = remits.remits_with_payment(d)
    return r.groupBy("payee_npi", _month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_claims"), F.count_if(F.coalesce(c("status") == "4", F.lit(False))).alias("n_denied"),
        _money_sum("charge").alias("total_charge"), _money_sum("paid").alias("total_paid"),
        _money_sum("patient_resp").alias("total_patient_resp"))


def claim_aging(d: Decoded) -> DataFrame:
    """Unanswered claims aged in 30-day buckets per payer, as of the latest arrival."""
    as_of = d.inbound.select(F.max(F.to_date("modified_at"))).scalar()
    open_claims = claim_remit_match(d, keep=("payer_id", "bht_date")).where(c("outcome") == "unmatched")
    aged = open_claims.withColumn("age", F.datediff(as_of, c("bht_date")))
    bucket = (F.when(c("bht_date").isNull(), F.lit("unknown")).when(c("age") <= 30, F.lit("0-30"))
              .when(c("age") <= 60, F.lit("31-60")).when(c("age") <= 90, F.lit("61-90")).otherwise(F.lit("91+")))
    return aged.groupBy("payer_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_claims"), _money_sum("charge").alias("total_charge"))


def claim_latest_version(d: Decoded) -> DataFrame:
    """The current version of every submitted claim; replacements supersede, voids cancel."""
    arrived = d.inbound.select("path", "modified_at")
    versions = claims.all_claims(d).join(arrived, "path").select(
        "path", "clm_pos", "claim_id", "billing_npi", "frequency_code", "charge", "modified_at")
    order = F.struct("modified_at", "path", "clm_pos")
    latest = versions.groupBy("billing_npi", "claim_id").agg(
        F.max_by(F.struct("path", "clm_pos", "frequency_code", "charge"), order).alias("cur"),
        F.count(F.lit(1)).alias("n_versions"))
    state = (F.when(c("cur.frequency_code") == "8", F.lit("void"))
             .when(c("n_versions") > 1, F.lit("replaced")).otherwise(F.lit("original")))
    return latest.select("billing_npi", "claim_id", c("cur.path").alias("path"),
                         c("cur.clm_pos").cast("int").alias("clm_pos"), c("cur.frequency_code").alias("frequency_code"),
                         c("cur.charge").alias("charge"), "n_versions", state.alias("state"))


def review_pairs(d: Decoded) -> DataFrame:
    """Each review request with the responses that answer it, the decision and the days taken."""
    txn = d.sound_transactions("278").select("path", "st_pos", "bht_date")
    ev = review_events(d).join(txn, ["path", "st_pos"], "left")
    req = ev.where(~c("is_response")).select(
        c("path").alias("request_path"), c("hl_pos").alias("request_hl_pos"), "trace", "request_ref", "member_id",
        c("bht_date").alias("req_date"))
    resp = ev.where(c("is_response")).select(
        c("path").alias("response_path"), c("hl_pos").alias("response_hl_pos"), c("trace").alias("r_trace"),
        c("request_ref").alias("r_ref"), c("member_id").alias("r_member"), "decision", c("bht_date").alias("resp_date"))
    cond = (req["trace"].eqNullSafe(resp["r_trace"]) & req["request_ref"].eqNullSafe(resp["r_ref"])
            & req["member_id"].eqNullSafe(resp["r_member"]))
    out = req.join(resp, cond, "left")
    return out.select("request_path", c("request_hl_pos").cast("int").alias("request_hl_pos"), "response_path",
                      c("response_hl_pos").cast("int").alias("response_hl_pos"), "trace", "member_id", "decision",
                      F.datediff(c("resp_date"), c("req_date")).cast("int").alias("days_to_decision"))


def review_turnaround(d: Decoded) -> DataFrame:
    """Hours from each review request to its response, per payer of the request and decision.

    Both times come from the header (BHT) of their own transaction. A pair in which one is missing or unreadable
    counts as a response without hours; a response dated before its request has negative ones.
    """
    bht = d.sound_segments("278").groupBy("path", "st_pos").agg(first_seg("BHT").alias("bht"))
    written = hhmmss(date8(F.get(c("bht"), 4)), F.get(c("bht"), 5))
    events = review_events(d).select("path", "hl_pos", "st_pos", "payer_id").join(
        bht.select("path", "st_pos", written.alias("written")), ["path", "st_pos"], "left")
    asked = events.select(c("path").alias("request_path"), c("hl_pos").alias("request_hl_pos"), "payer_id", c("written").alias("asked"))
    answered = events.select(c("path").alias("response_path"), c("hl_pos").alias("response_hl_pos"), c("written").alias("answered"))
    pairs = review_pairs(d).join(asked, ["request_path", "request_hl_pos"]).join(answered, ["response_path", "response_hl_pos"])
    hours = F.timestamp_diff("SECOND", c("asked"), c("answered")) / F.lit(3600.0)
    return pairs.withColumn("hours", hours).groupBy("payer_id", "decision").agg(
        F.count(F.lit(1)).alias("n_responses"), F.count("hours").alias("n_timed"), F.avg("hours").alias("mean_hours"),
        F.median("hours").alias("median_hours"), F.max("hours").alias("max_hours"))


def review_decision_summary(d: Decoded) -> DataFrame:
    """Review decisions per payer and month, with the number of services they cover."""
    txn = d.sound_transactions("278").select("path", "st_pos", "bht_date")
    ev = review_events(d).where(c("is_response")).join(txn, ["path", "st_pos"], "left")
    svc = review_services(d).where(c("ev_hl_pos").isNotNull()).groupBy("path", c("ev_hl_pos").alias("hl_pos")) \
        .agg(F.count(F.lit(1)).alias("n_svc"))
    out = ev.join(svc, ["path", "hl_pos"], "left")
    return out.groupBy("payer_id", _month("bht_date").alias("month"), "decision").agg(
        F.count(F.lit(1)).alias("n_events"), F.coalesce(F.sum("n_svc"), F.lit(0)).cast("bigint").alias("n_services"))


def approx_distinct_members_by_payer(d: Decoded) -> DataFrame:
    """Subscriber rows and an estimate of distinct members per payer (HyperLogLog++, 1% error)."""
    from claimframes.plans.claims import subscribers
    return subscribers(d).groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("n_subscribers"),
        F.approx_count_distinct("member_id", rsd=0.01).cast("double").alias("approx_members"))


def days_to_payment_quantiles(d: Decoded) -> DataFrame:
    """Approximate median and 90th percentile of days from service to payment per payer."""
    r = remits.remits_with_payment(d).where(c("payment_date").isNotNull() & c("claim_date").isNotNull())
    r = r.withColumn("days", F.datediff("payment_date", "claim_date"))
    q = F.percentile_approx("days", [0.5, 0.9], 10000)
    return r.groupBy("payer_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "payer_id", "n", c("q")[0].cast("int").alias("p50"), c("q")[1].cast("int").alias("p90"))


def line_charge_quantiles_by_procedure(d: Decoded) -> DataFrame:
    """Approximate median and 95th percentile line charge per procedure, with exact count and total."""
    lines = claims.all_lines(d).where(c("charge").isNotNull())
    q = F.percentile_approx("charge", [0.5, 0.95], 10000)
    return lines.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("charge").cast(AMOUNT).alias("total_charge"), q.alias("q")
    ).select("procedure_code", "n_lines", "total_charge", c("q")[0].cast(AMOUNT).alias("median_charge"),
             c("q")[1].cast(AMOUNT).alias("p95_charge"))
