"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from rigflow.operators import features as feat
from rigflow.operators import reports as rep
from rigflow.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_carry_no_arrays(df) -> bool:
    """True when no shuffle exchange in the plan moves an array column."""
    p = df._jdf.queryExecution().executedPlan()
    found = []

    def walk(node):
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return walk(node.executedPlan())
        if "QueryStage" in name:
            return walk(node.plan())
        if "Exchange" in name:
            found.append(node.output().toString())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(p)
    return found and not any("array" in o.lower() for o in found)


def test_pressure_means_scans_two_directories_and_shuffles_scalars(spark, data_dir):
    files = tables.signal_files(spark, f"{data_dir}/sf0.01")
    df = feat.pressure_means(files)
    text = plan(df)
    assert "StringContains(path,/Sensor1/)" in text and "StringContains(path,/Sensor2/)" in text
    assert "/Sensor3/" not in text
    assert "BatchEvalPython" not in text
    scan = re.search(r"ReadSchema: struct<([^>]*)>", text)
    assert scan is not None and "size_bytes" not in scan.group(1)


def test_peak_features_shuffle_no_arrays(spark, data_dir):
    files = tables.signal_files(spark, f"{data_dir}/sf0.01")
    for df in (feat.pressure_means(files), feat.fft_magnitudes(files), feat.dct_magnitudes(files)):
        df.collect()
        assert exchanges_carry_no_arrays(df)
        assert "BatchEvalPython" not in plan(df)


def test_worst_predictions_limits_before_the_shuffle(spark, data_dir):
    df = rep.worst_predictions(tables.predictions(spark, f"{data_dir}/sf0.01"))
    text = plan(df)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_model_filter_reaches_the_scan(spark, data_dir):
    df = tables.predictions(spark, f"{data_dir}/sf0.01", ["ridge"])
    assert "In(model, [ridge])" in plan(df) or "EqualTo(model,ridge)" in plan(df)
