"""Ready-to-run jobs: functions of a session and a data folder that return a result table.

The tables may be Parquet or CSV with a header, and a job that reads only speeches also takes CSV exports or a
loaded table in place of the folder; see :func:`rostrum.sources.tables.read_table`. ``python -m rostrum`` runs any job.

A job that stores tables or models also takes a ``work_dir``. Given the same one again, it resumes from it;
given none, it starts afresh in the cluster's shared folder.

Where a result can be stated exactly, a constant ``<JOB>_SQL`` beside the job states it in DuckDB's SQL.
"""
