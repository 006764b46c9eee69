"""Episodes of care: connected groups of claims, their corrections and their remittances.

The links are equalities on keys. Instead of pairing nodes, which would square the size of a
group sharing a key, every node is linked to its keys, and an episode is a connected component
of that graph. Long chains of corrections need few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimframes.operators.components import connected_components
from claimframes.plans import claims, remits
from claimframes.plans.common import reference_ids
from claimframes.plans.decoded import Decoded

c = F.col


def _edges(d: Decoded) -> tuple[DataFrame, DataFrame]:
    """Nodes (path, seg_pos, kind) and node-to-key edges."""
    cl = claims.all_claims(d).select("path", c("clm_pos").alias("seg_pos"), "billing_npi", "claim_id")
    pay = remits.remits_with_payment(d).select("path", c("clp_pos").alias("seg_pos"), "payee_npi", "claim_id",
                                               "payer_claim_id")
    nodes = cl.select("path", "seg_pos", F.lit("claim").alias("kind")).unionByName(
        pay.select("path", "seg_pos", F.lit("payment").alias("kind")))
    # Key 1: (billing NPI, claim id), shared by versions of a claim and the payments answering them.
    claim_key = F.concat_ws("\u0001", F.lit("id"), c("billing_npi"), c("claim_id"))
    k1_claims = cl.where(c("billing_npi").isNotNull() & c("claim_id").isNotNull()) \
        .select("path", "seg_pos", claim_key.alias("key"))
    pay_key = F.concat_ws("\u0001", F.lit("id"), c("payee_npi"), c("claim_id"))
    k1_pay = pay.where(c("payee_npi").isNotNull() & c("claim_id").isNotNull()) \
        .select("path", "seg_pos", pay_key.alias("key")) \
        .join(k1_claims.select("key").distinct(), "key", "left_semi")
    # Key 2: the payer claim number a correction cites (REF F8 on the claim) and a payment carries.
    f8 = reference_ids(d).where((c("qualifier") == "F8") & (c("anchor_id") == "CLM") & c("value").isNotNull()) \
        .select("path", c("anchor_pos").alias("seg_pos"), F.concat_ws("\u0001", F.lit("f8"), c("value")).alias("key"))
    pay_f8 = pay.where(c("payer_claim_id").isNotNull()).select(
        "path", "seg_pos", F.concat_ws("\u0001", F.lit("f8"), c("payer_claim_id")).alias("key"))
    both = f8.select("key").distinct().join(pay_f8.select("key").distinct(), "key")
    k2 = f8.join(both, "key", "left_semi").unionByName(pay_f8.join(both, "key", "left_semi"))
    edges = k1_claims.unionByName(k1_pay).unionByName(k2).distinct()
    return nodes, edges


def claim_episodes(d: Decoded) -> DataFrame:
    """One row per claim or payment with its episode (smallest member) and episode size."""
    nodes, edges = _edges(d)
    # Keys sort after all nodes, so that a component is named by its smallest claim or payment.
    node = F.struct(F.lit(False).alias("is_key"), c("path").alias("name"), c("seg_pos").cast("int").alias("pos"))
    key = F.struct(F.lit(True).alias("is_key"), c("key").alias("name"), F.lit(0).alias("pos"))
    linked = connected_components(edges.select(node.alias("u"), key.alias("v"))).where(~c("node.is_key"))
    out = nodes.withColumn("node", node).join(linked, "node", "left").withColumn("episode", F.coalesce("component", "node"))
    sized = out.groupBy("episode").agg(F.count(F.lit(1)).alias("episode_size"))
    return out.join(sized, "episode").select("path", c("seg_pos").cast("int").alias("seg_pos"), "kind", c("episode.name").alias("episode_path"),
                                             c("episode.pos").alias("episode_pos"), "episode_size")
