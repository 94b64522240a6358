"""Predict the probability that a pair is confirmed, so that limited lookup capacity can be prioritised."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators.history import TIME_ORDER, select_checks
from holdercheck.operators.joins import join_summary
from holdercheck.operators.linkage import PLACEHOLDER_TAX_ID
from holdercheck.operators.ordering import first_per_key
from holdercheck.scratch import materialize

# Low-cardinality categorical features that are available before a pair is looked up.
FEATURE_EXPRESSIONS = {
    "vendor": "vendor",
    "company": "company",
    "enabled": "enabled",
    "placeholder": f"tax_id = '{PLACEHOLDER_TAX_ID}'",
    "named": "name IS NOT NULL",
    "long_unit": "length(unit) > 10",
    "phones": "least(nvl(phones, 0), 3)",
    "has_mobile": "has_mobile",
    "addresses": "least(nvl(addresses, 0), 2)",
    "has_postal_code": "has_postal_code",
    "state": "state",
}

# L2 regularisation strength, measured in training rows. Its effect shrinks as the training set grows.
PRIOR_STRENGTH = 4.0


def build_unit_features(
    units: DataFrame, customers: DataFrame, addresses: DataFrame, phones: DataFrame
) -> DataFrame:
    """Compute ``FEATURE_EXPRESSIONS`` for each ``unit_id``. Missing values form a separate category."""
    phone_features = phones.groupBy("customer_id").agg(
        F.expr("count(number) AS phones"), F.expr("any(kind = 'mobile') AS has_mobile")
    )
    customer_features = customers.selectExpr(
        "id AS customer_id", "tax_id", "name", "vendor"
    ).join(phone_features, "customer_id", "left")
    address_features = addresses.groupBy("unit_id").agg(
        F.expr("count(*) AS addresses"),
        F.expr("count(postal_code) > 0 AS has_postal_code"),
        F.expr("min(state) AS state"),
    )
    joined = join_summary(
        units.withColumnRenamed("id", "unit_id"), customer_features, ["customer_id"]
    )
    joined = joined.join(address_features, "unit_id", "left")
    return joined.selectExpr(
        "unit_id",
        *(
            f"nvl(string({sql}), '?') AS {name}"
            for name, sql in FEATURE_EXPRESSIONS.items()
        ),
    )


def with_cohorts(
    features: DataFrame, attempts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add each unit's ``label`` (whether its first check confirmed it) and ``cohort``.

    The cohort is 'training' for units first checked before ``cutoff``, 'holdout' for other checked units, and
    'unchecked' for the rest.
    """
    first_checks = first_per_key(
        select_checks(attempts, "double(status = 'active') AS label"),
        ["unit_id"],
        TIME_ORDER,
    )
    cohort_sql = (
        f"if(updated_at < TIMESTAMP_NTZ '{cutoff}', 'training', 'holdout') AS cohort"
    )
    labelled = features.join(
        first_checks.selectExpr("unit_id", "label", cohort_sql), "unit_id", "left"
    )
    return labelled.fillna("unchecked", ["cohort"])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the unit features.

    Units with identical features and label are first aggregated into one weighted row, so the cost of each optimizer
    iteration does not grow with the table. A featureless pseudo-count of 0.5 per label smooths the base rate,
    which keeps the model well defined when the training set is empty or contains only one class.
    """
    weighted_rows = labelled.groupBy(*FEATURE_EXPRESSIONS, "label").agg(
        F.expr("double(count(*)) AS weight")
    )
    prior = labelled.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    # Sort so that floating-point sums do not depend on the physical layout of the input tables.
    weighted_rows = materialize(
        weighted_rows.unionByName(prior, allowMissingColumns=True).orderBy(
            *FEATURE_EXPRESSIONS, "label"
        )
    )
    total_weight = weighted_rows.agg(F.sum("weight")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(FEATURE_EXPRESSIONS), outputCol="features", numFeatures=4096
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=PRIOR_STRENGTH / total_weight,
            standardization=False,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_rows)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Replace the feature columns with ``p_active``, the probability that a lookup confirms the unit."""
    passthrough_columns = [
        name for name in features.columns if name not in FEATURE_EXPRESSIONS
    ]
    return model.transform(features).select(
        *passthrough_columns,
        F.round(vector_to_array("probability")[1], 6).alias("p_active"),
    )
