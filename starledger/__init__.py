"""Incremental ELT and engagement analytics over code-repository star feeds, on Spark.

Landed listing responses are classified, truncated and flattened into star records; records
are upserted into a keyed raw table; the raw table is refined into base, enriched and
per-user rollup layers that are tested before they are published; reports, archive
reconciliation, identity resolution and streaming variants read those layers.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
operators, so Catalyst sees one plan per job and the work partitions across a cluster.
"""

__version__ = "0.1.0"
