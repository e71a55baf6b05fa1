"""rigflow: feature extraction and flow regression for multi-channel rig recordings on Spark.

Subpackages:

* ``rigflow.functions`` — column expressions: path keys, body parsing, signal
  statistics and spectra;
* ``rigflow.sources`` — readers and writers: Parquet tables, raw sensor
  directories, CSV feature folders;
* ``rigflow.operators`` — DataFrame-to-DataFrame operators: features, labels,
  logger samples, models and reports;
* ``rigflow.plans`` — end-to-end jobs that read the tables, write their outputs
  and return the result as a DataFrame;
* ``rigflow.streaming`` — the same work as continuous Structured Streaming jobs.
"""

__version__ = "0.1.0"
