"""Entry points that run each job and report on a snapshot of the guide's tables, given ``(spark, data_dir)``.

``data_dir`` contains the tables as ``<name>.parquet`` and is never modified. Each job runs end to end against a fresh
warehouse in the shared checkpoint folder, and its result is read back from its output. These calls are therefore dry
runs that show what a job would do to the snapshot. The ``sql`` folder computes the same results independently.
"""
