"""Label CSV files, read whole, as typed label rows.

A file has a header that names Index, Label, Weight and Note in any order and
case.  It may start with a byte-order mark, end its lines in LF or CRLF and quote
fields, which may then hold commas, line breaks and doubled quotes.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.functions.tokens import WHITESPACE, is_finite, token_value

LABEL_FILE = "/FlowLabel.csv"
NAMES = ("index", "label", "weight", "note")


def label_records(files: DataFrame) -> DataFrame:
    """(path, index, label, weight, note) as written, one row per record of every distinct label file."""
    names = NAMES
    field = re.compile(r'(?:"((?:[^"]++|"")*+)"|([^,\n]*?))(,|\r?\n|\r?\Z)')

    def records(batches):
        for batch in batches:
            rows = []
            for path, body in zip(batch["path"], batch["body"]):
                lines, line = [], []
                for quoted, plain, end in field.findall(body.removeprefix("\ufeff")):
                    line.append(quoted.replace('""', '"') or plain)
                    if end != ",":
                        lines.append(line)
                        line = []
                header, *lines = [x for x in lines if x != [""]] or [[]]
                header = [x.strip().lower() for x in header]
                at = [header.index(x) if x in header else len(header) for x in names]
                rows += [(path, *(x[k] if k < len(x) else None for k in at)) for x in lines]
            yield pd.DataFrame(rows, columns=["path", *names], dtype=object)

    listed = files.where(F.col("path").endswith(LABEL_FILE)).select("path", "body").dropDuplicates(["path"])
    return listed.mapInPandas(records, "path string, index string, label string, weight string, note string")


def typed_labels(records: DataFrame) -> DataFrame:
    """(path, experiment_id, label, weight, operator_note, reason) of label records.

    ``reason`` is NULL for usable records, else no_experiment or bad_label.
    """
    index, label, weight = (F.btrim(F.col(c), F.lit(WHITESPACE)) for c in ("index", "label", "weight"))
    typed = records.select(
        "path",
        F.when(index.rlike(r"^[+-]?[0-9]+$"), index.try_cast("bigint")).alias("experiment_id"),
        token_value(label).alias("label"),
        token_value(weight).alias("weight"),
        F.nullif("note", F.lit("")).alias("operator_note"),
    )
    return typed.withColumn("weight", F.when(is_finite(F.col("weight")), F.col("weight"))).withColumn(
        "reason", F.when(F.col("experiment_id").isNull(), "no_experiment").when(~is_finite(F.col("label")), "bad_label"))
