"""Reading raw sensor directories gives the same results as the file table."""

from __future__ import annotations

import gc
import math
import os

from rigflow.operators import features as feat
from rigflow.sources.sensor_dirs import scan_sensor_dirs


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_scan_sensor_dirs_and_pressure_means(spark, scratch):
    # Made-up recordings: a trailing comma, a padded id, a bad token, a stray file.
    write(scratch, "Sensor1/row1.csv", "1,2,3,\n")
    write(scratch, "Sensor2/row1.csv", "4, 5e0 ,6")
    write(scratch, "Sensor1/row0002.csv", "1,x,3")
    write(scratch, "Sensor2/row2.csv", "2,2")
    write(scratch, "Sensor2/notes-2.txt", "not a recording")
    write(scratch, "Sensor3/row9.csv", "9,9")
    files = scan_sensor_dirs(spark, scratch, ["Sensor1", "Sensor2"])
    assert files.columns == ["path", "body", "size_bytes", "arrived_at"]
    assert files.count() == 5
    got = {r["experiment_id"]: (r["p1"], r["p2"]) for r in feat.pressure_means(files).collect()}
    assert set(got) == {1, 2}
    assert math.isclose(got[1][0], 2.0) and math.isclose(got[1][1], 5.0)
    assert got[2][0] is None and math.isclose(got[2][1], 2.0)


def test_zero_byte_files_keep_their_experiment(spark, scratch):
    # Made-up recordings; experiment 2 has nothing but empty files.
    root = os.path.join(scratch, "rig 7")
    write(root, "Sensor1/row1.csv", "1,2,3")
    write(root, "Sensor2/row1.csv", "4,5,6")
    for name in ("Sensor1/row2.csv", "Sensor2/row2.csv", "Sensor2/_SUCCESS", "Sensor2/.row3.csv.crc"):
        write(root, name, "")
    os.utime(os.path.join(root, "Sensor1/row2.csv"), (1e9, 1e9))
    os.utime(os.path.join(root, "Sensor1/row1.csv"), (1e9, 1e9))
    files = scan_sensor_dirs(spark, root, ["Sensor1", "Sensor2"])
    rows = {"/".join(r.path.split("/")[-2:]): r for r in files.collect()}
    assert set(rows) == {"Sensor1/row1.csv", "Sensor2/row1.csv", "Sensor1/row2.csv", "Sensor2/row2.csv"}
    empty, full = rows["Sensor1/row2.csv"], rows["Sensor1/row1.csv"]
    assert (empty.body, empty.size_bytes, empty.arrived_at) == ("", 0, full.arrived_at)
    assert empty.path == full.path.replace("row1", "row2")
    got = {r["experiment_id"]: (r["p1"], r["p2"]) for r in feat.pressure_means(files).collect()}
    assert got == {1: (2.0, 5.0), 2: (None, None)}


def test_listing_a_folder_does_not_ask_for_every_file(spark, scratch, monkeypatch):
    for k in range(500):
        write(scratch, f"Sensor1/row{k}.csv", "1,2" if k else "")  # made-up recordings
    gc.collect()  # objects left by earlier work are released through the same client
    client = spark.sparkContext._gateway._gateway_client
    send, sent = client.send_command, []
    monkeypatch.setattr(client, "send_command", lambda *args, **options: sent.append(1) or send(*args, **options))
    files = scan_sensor_dirs(spark, scratch, ["Sensor1"])
    assert 0 < len(sent) < 500
    assert files.count() == 500
