"""Reports over the contacts table: bias of the outcome, sparse export, channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.models.batch_inference import routed_scores
from lathe.operators import bias
from lathe.operators.prepare import fit_dummies
from lathe.plans.conversion import LABEL, NUMERIC_FEATURES, STRING_FEATURES, distinct_contacts, prepare_contacts
from lathe.sources.codecs import encode_libsvm
from lathe.sources.tables import read_table

BIAS_FACETS = ["job", "marital", "education"]


def data_bias_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pre-training bias of the outcome for every job, marital and education level against the rest."""
    contacts = distinct_contacts(read_table(spark, sf_dir, "prospects"))
    return bias.data_bias(contacts, (F.col("y") == "yes").cast("int"), BIAS_FACETS)


def conditional_disparity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conditional demographic disparity of the outcome for contacts aged 60 or more, by education."""
    contacts = distinct_contacts(read_table(spark, sf_dir, "prospects")).filter(F.col("age").isNotNull())
    return bias.conditional_disparity(
        contacts, (F.col("y") == "yes").cast("int"), F.col("age") >= 60, "education"
    )


def libsvm_feature_order(numeric: list[str], indicators: list[str]) -> list[str]:
    """Numeric columns in table order, then every 0/1 indicator column sorted by name."""
    return [*numeric, *sorted(indicators)]


def libsvm_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepared contacts as sparse ``label index:value`` lines (1-based, zeros and nulls omitted)."""
    prepared = prepare_contacts(read_table(spark, sf_dir, "prospects"))
    encoder = fit_dummies(prepared.filter(F.col("split") == "train"), STRING_FEATURES)
    frame = encoder.transform(prepared)
    flags = [c for c in NUMERIC_FEATURES if c in ("no_previous_contact", "not_working")]
    numeric = [c for c in NUMERIC_FEATURES if c not in flags]
    order = libsvm_feature_order(numeric, [*flags, *encoder.output_columns()])
    return encode_libsvm(frame, LABEL, order, keep=["contact_id"])


def routed_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each contact's score by the linear model of its own segment (job and education)."""
    contacts = read_table(spark, sf_dir, "prospects").dropDuplicates(["contact_id"])
    features = contacts.columns
    contacts = contacts.withColumn("segment", F.concat("job", F.lit("/"), "education"))
    scored = routed_scores(contacts, read_table(spark, sf_dir, "segment_coefficients"), "segment", features)
    return scored.select("contact_id", "segment", (1 / (1 + F.exp(-F.col("prediction")))).alias("score"))
