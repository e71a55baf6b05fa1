"""Recording file names.

A recording file sits in a sensor directory and is named after its experiment:
``.../Sensor3/row6912.csv``.  Only the last two path components count, so a
parent directory that happens to contain ``row`` (``narrow_band/``) does not
disturb the key, and zero-padded ids (``row0000006912.csv``) give the same key.
Anything else in a sensor directory (notes, checksums, ``.tmp`` or ``.bak``
copies) is not a recording.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A recording path ends in /Sensor<K>/row<digits>.csv, K from 1 to 4, case as written.
RECORDING_PATTERN = r"/(Sensor[1-4])/row([0-9]+)\.csv$"


def is_recording(path: Column) -> Column:
    """True for paths that name a recording file."""
    return path.rlike(RECORDING_PATTERN)


def channel_of(path: Column) -> Column:
    """Channel name ('Sensor1' … 'Sensor4') of a recording path, NULL otherwise."""
    return F.when(is_recording(path), F.regexp_extract(path, RECORDING_PATTERN, 1))


def experiment_id_of(path: Column) -> Column:
    """Numeric experiment id of a recording path (leading zeros ignored), NULL otherwise.

    Digit strings too long for a 64-bit integer give NULL rather than an error.
    """
    digits = F.regexp_extract(path, RECORDING_PATTERN, 2)
    return F.when(is_recording(path), digits.try_cast("bigint"))


def channel_dir_filter(path: Column, channels) -> Column:
    """A cheap substring predicate on the sensor directories, pushed down to the scan.

    It only narrows the rows read; :func:`is_recording` still decides exactly.
    """
    cond = None
    for ch in channels:
        c = path.contains(f"/{ch}/")
        cond = c if cond is None else (cond | c)
    return cond
