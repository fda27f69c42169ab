"""authwatch: find password-guessing attacks in authentication logs with Spark.

Modules:

- ``sources``: reading login tables, parsing delivered CSV lines, model tables.
- ``functions``: column expressions shared by every job (port parsing, time
  windows, deterministic hash-derived randomness).
- ``operators``: DataFrame -> DataFrame building blocks (splits, features,
  scans, detectors, evaluation, sketches, attack injection).
- ``plans``: whole jobs that read a folder of tables and return a DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and alert jobs.
"""

__version__ = "0.1.0"
