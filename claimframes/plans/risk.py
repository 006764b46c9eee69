"""A denial-risk model learned from submitted claims and their remittance outcomes.

Claims that a remittance answered are labelled denied (every answer has status 4) or
paid; a logistic regression on the claim's payer, kind, frequency, charge and line count
is fitted with Spark ML on 80% of them, drawn by a hash of the claim. The other 20% are
marked as test rows to judge it by. Every claim, answered or not, is then scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimframes.plans import analytics
from claimframes.plans.decoded import Decoded
from claimframes.session import cut_lineage

c = F.col
CATEGORIES = ("payer_id", "kind", "frequency_code")


def claim_features(d: Decoded) -> DataFrame:
    feats = analytics.claim_remit_match(d, keep=("payer_id", "kind", "frequency_code", "n_lines"))
    return feats.select(
        "path", "clm_pos", "claim_id", "billing_npi", "outcome",
        *[F.coalesce(c(x), F.lit("none")).alias(x) for x in CATEGORIES],
        F.log1p(F.greatest(F.coalesce(c("charge").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_charge"),
        F.coalesce(c("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
        F.when(c("outcome") == "denied", 1.0).when(c("outcome") == "paid", 0.0).alias("label"),
    )


def denial_risk_model(d: Decoded, seed: int = 7) -> DataFrame:
    """Every claim with its denial risk; answered claims also carry their outcome and split."""
    feats = cut_lineage(claim_features(d))  # the model reads them many times
    # By claim, so that copies and versions of one claim never fall on both sides.
    drawn = F.pmod(F.xxhash64("claim_id", "billing_npi", F.lit(seed)), F.lit(10)) < 8
    train = feats.where(c("label").isNotNull() & drawn)
    stages = [StringIndexer(inputCol=x, outputCol=x + "_ix", handleInvalid="keep") for x in CATEGORIES]
    stages.append(OneHotEncoder(inputCols=[x + "_ix" for x in CATEGORIES], outputCols=[x + "_vec" for x in CATEGORIES],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[x + "_vec" for x in CATEGORIES] + ["log_charge", "n_lines"],
                                  outputCol="features"))
    stages.append(LogisticRegression(maxIter=50, regParam=0.01, labelCol="label", featuresCol="features"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(feats)
    split = (F.when(c("label").isNull(), F.lit("unlabelled"))
             .when(drawn, F.lit("train")).otherwise(F.lit("test")))
    return scored.select("path", c("clm_pos").cast("int").alias("clm_pos"), "claim_id", "billing_npi", "payer_id",
                         "outcome", split.alias("split"),
                         vector_to_array("probability")[1].alias("denial_risk"))
