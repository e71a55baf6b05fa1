"""The flow label table: loading, conflicts, the hold-out split and label quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.functions.tokens import is_finite
from rigflow.schemas import FLOW_LABEL_COLUMNS, SPLIT_SEED, TRAIN_FRACTION


def load_flow_labels(labels: DataFrame) -> DataFrame:
    """Accepted label rows: an experiment id and a finite label; exact repeats kept once.

    Rows that share an experiment but differ elsewhere are re-measurements and
    are all kept.
    """
    ok = F.col("experiment_id").isNotNull() & is_finite(F.col("label"))
    return labels.where(ok).select(*FLOW_LABEL_COLUMNS).distinct()


def rejected_flow_labels(labels: DataFrame) -> DataFrame:
    """Label rows that cannot be used, with the reason, exact repeats kept once."""
    reason = (
        F.when(F.col("experiment_id").isNull(), F.lit("no_experiment"))
        .when(F.col("label").isNull(), F.lit("no_label"))
        .when(~is_finite(F.col("label")), F.lit("label_not_finite"))
    )
    return (
        labels.select(*FLOW_LABEL_COLUMNS)
        .distinct()
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Experiments whose non-NULL labels take more than one distinct value."""
    stats = (
        labels.where(F.col("experiment_id").isNotNull())
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("label").alias("n_labels"),
            F.min("label").alias("min_label"),
            F.max("label").alias("max_label"),
        )
    )
    return stats.where(F.col("n_labels") > 1)


def split_fraction(experiment_id: Column, seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) fixed by the seed and the experiment id.

    The first eight hex digits of md5('<seed>:<experiment_id>') read as an
    unsigned integer and divided by 2^32.  It depends on nothing but the key,
    so the split does not change with partitioning, row order or other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), experiment_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)


def is_train(experiment_id: Column, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> Column:
    return split_fraction(experiment_id, seed) < fraction


def train_test_split(labels: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """(experiment_id, split) for every distinct labelled experiment."""
    ids = labels.where(F.col("experiment_id").isNotNull()).select("experiment_id").distinct()
    split = F.when(is_train(F.col("experiment_id"), seed, fraction), F.lit("train")).otherwise(
        F.lit("test")
    )
    return ids.select("experiment_id", split.alias("split"))


def label_quantiles(labels: DataFrame, probabilities=None, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the finite labels (deciles by default).

    ``percentile_approx`` is a mergeable sketch aggregated map-side; the rank of
    each returned label is within n/accuracy of q*n.
    """
    probs = probabilities or [round(0.1 * i, 1) for i in range(1, 10)]
    finite = labels.where(is_finite(F.col("label")))
    q = finite.agg(
        F.percentile_approx("label", F.array(*[F.lit(p) for p in probs]), accuracy).alias("qs")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("qs").alias("label"))
    return q.select(F.inline(pairs)).where(F.col("label").isNotNull())
