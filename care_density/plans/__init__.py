"""The jobs: loads, reports, lookups, audits and analytics.

Each module holds pure ``DataFrame -> DataFrame`` functions and, for the
public jobs, a function of ``(spark, source_dir)`` that reads the deliveries
in ``source_dir`` and runs the job end to end.
"""
