"""Jobs over archived campaigns, and the quality summary of all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.operators import consolidation, label_files
from rigflow.operators import models as mdl
from rigflow.operators import reports as rep
from rigflow.operators.labels import rejected_flow_labels
from rigflow.operators.ranking import global_row_number
from rigflow.operators.signals import file_statuses
from rigflow.plans import file_jobs
from rigflow.plans.model_jobs import save_fits
from rigflow.schemas import CHANNELS
from rigflow.session import join_path, run_dir
from rigflow.sources import feature_folders as ff
from rigflow.sources import tables
from rigflow.sources.campaign_dirs import write_label_file, write_sensor_dirs


def import_label_files(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Write the label table of all label CSVs and a quarantine of rejected records; return the table."""
    base = out or run_dir(spark, "import_label_files")
    records = label_files.typed_labels(label_files.label_records(tables.archive_files(spark, tables_dir)))
    records.write.parquet(join_path(base, "records"))
    records = spark.read.parquet(join_path(base, "records"))
    records.where("reason is null").drop("reason").write.parquet(join_path(base, "labels"))
    records.where("reason is not null").write.parquet(join_path(base, "quarantine"))
    return spark.read.parquet(join_path(base, "labels"))


def archive_training_run(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """From raw sensor files and label CSVs to features, six models and their compared predictions.

    Writes under ``out``: the label table, the three feature folders, the
    training table, ``predictions`` by model, the metrics ``report`` and the
    long table ``curves`` behind the comparison chart.  Returns one row per test
    experiment, numbered by ascending label, with four models' predictions.
    """
    base = out or run_dir(spark, "archive_training_run")
    labels = import_label_files(spark, tables_dir, join_path(base, "label_import"))
    features = mdl.file_features(tables.archive_files(spark, tables_dir))
    features.write.parquet(join_path(base, "features"))
    features = spark.read.parquet(join_path(base, "features"))
    ff.write_pressure_folder(features, join_path(base, "pressure"))
    ff.write_magnitude_folder(features, join_path(base, "magnitude"))
    ff.write_phase_folder(features, join_path(base, "phase"))

    mdl.with_split(mdl.scale(mdl.join_labels(features, labels))).write.parquet(join_path(base, "scaled"))
    predictions = save_fits(spark.read.parquet(join_path(base, "scaled")), base)
    rep.prediction_curves(predictions).write.parquet(join_path(base, "curves"))
    wide = rep.predictions_wide(predictions, rep.CURVE_SERIES)
    return global_row_number(wide, ["label", "experiment_id"], "x").select("x", "experiment_id", "label", *rep.CURVE_SERIES)


def consolidate_archive(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Merge all run folders into one campaign, and extract the features from the merged folders.

    Writes under ``out``: ``campaign``, with one file per experiment and channel
    in its sensor directories and all labels in one CSV; the saves of
    conflicting channels as ``quarantine``; and the three feature folders.  A
    conflicting channel gets a blank file, so that the experiment's other
    features can still be computed.  Returns the features of all experiments
    with files in all channels, with the number of channels that were saved
    several times and of those that conflict.
    """
    base = out or run_dir(spark, "consolidate_archive")
    campaign = join_path(base, "campaign")
    consolidation.distinct_saves(tables.archive_files(spark, tables_dir)).write.parquet(join_path(base, "saves"))
    saves = spark.read.parquet(join_path(base, "saves"))
    consolidation.judge_saves(saves).write.parquet(join_path(base, "channels"))
    channels = spark.read.parquet(join_path(base, "channels"))
    saves.join(channels.where("conflict"), consolidation.KEY).select(
        *consolidation.KEY, "path", "body").write.parquet(join_path(base, "quarantine"))

    kept = saves.join(channels.select(F.col("kept").alias("path"), "conflict"), "path")
    write_sensor_dirs(
        kept.withColumn("body", F.when(F.col("conflict") | (F.col("body") == ""), "\n").otherwise(F.col("body"))), campaign)
    write_label_file(import_label_files(spark, tables_dir, join_path(base, "label_import")), campaign)

    complete = channels.groupBy("experiment_id").agg(
        F.count_if("resaved").cast("int").alias("n_resaved"), F.count_if("conflict").cast("int").alias("n_conflicts"),
        F.count("*").alias("n")).where(F.col("n") == len(CHANNELS)).drop("n")
    for job in (file_jobs.pressure_means, file_jobs.fft_magnitudes, file_jobs.phase_differences):
        complete = complete.join(job(spark, campaign, join_path(base, job.__name__)), "experiment_id", "left")
    return complete


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feed, reason, day, n): unusable files and label rows by the UTC day on which they arrived."""

    def counted(rows: DataFrame, feed: str, time: str) -> DataFrame:
        day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
        return rows.groupBy(F.lit(feed).alias("feed"), "reason", day.alias("day")).agg(F.count("*").alias("n"))

    def files(listed: DataFrame, feed: str) -> DataFrame:
        sensor_files = listed.where(~F.col("path").endswith(label_files.LABEL_FILE))
        bad = file_statuses(sensor_files).where("status <> 'ok'").withColumnRenamed("status", "reason")
        return counted(bad, feed, "arrived_at")

    labels = rejected_flow_labels(tables.flow_labels(spark, tables_dir)).withColumn(
        "reason", F.when(F.col("reason") == "no_experiment", F.col("reason")).otherwise("bad_label"))
    return (
        files(tables.signal_files(spark, tables_dir), "signal_files")
        .unionByName(files(tables.archive_files(spark, tables_dir), "archive_files"))
        .unionByName(counted(labels, "flow_labels", "measured_at"))
    )
