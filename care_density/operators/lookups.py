"""Bulk lookups: answer a table of keys against a stored report.

The lookup server answers one key per request; here a whole request log is
answered at once as a semi-join.  Keys are de-duplicated first (a partial
aggregation), so a key asked a million times costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def bulk_lookup(report: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``report`` whose ``on`` columns equal those of some key row.
    A miss gives no row; a key asked many times gives its rows once."""
    wanted = keys.select(*on).dropna().distinct()
    return report.join(wanted, on=on, how="left_semi")
