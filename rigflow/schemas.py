"""Names, channel layout and table schemas shared by every job.

A flow-rig experiment is recorded by four sensors.  Sensor1 and Sensor2 are
pressure channels (p1, p2); Sensor3 and Sensor4 are the C channels (C1, C2).
The models see five features in a fixed order.
"""

from __future__ import annotations

# Sensor directory names, in channel order.
CHANNELS = ("Sensor1", "Sensor2", "Sensor3", "Sensor4")
PRESSURE_CHANNELS = ("Sensor1", "Sensor2")
C_CHANNELS = ("Sensor3", "Sensor4")

# Model features, in the order the feature vector is assembled.
FEATURES = ("p1", "p2", "c1", "c2", "phase_difference")

# Coefficient rows of the linear models: the intercept, then the features.
TERMS = ("intercept",) + FEATURES

# Model names used in saved predictions.
TREE_MODELS = ("tree_depth3", "tree_depth4", "tree_depth5")
MODEL_NAMES = TREE_MODELS + ("gaussian_glm", "ridge", "lasso", "weighted_ls")

# Seed of the hold-out split.
SPLIT_SEED = 284
TRAIN_FRACTION = 0.8

SIGNAL_FILES_COLUMNS = ("path", "body", "size_bytes", "arrived_at")
SAMPLE_LOG_COLUMNS = ("experiment_id", "channel", "sample_idx", "value", "logged_at")
FLOW_LABEL_COLUMNS = ("experiment_id", "label", "weight", "measured_at", "operator_note")

SIGNAL_FILES_DDL = "path string, body string, size_bytes bigint, arrived_at timestamp"
SAMPLE_LOG_DDL = (
    "experiment_id bigint, channel string, sample_idx bigint, value double, logged_at timestamp"
)
FLOW_LABELS_DDL = (
    "experiment_id bigint, label double, weight double, measured_at timestamp, "
    "operator_note string"
)
