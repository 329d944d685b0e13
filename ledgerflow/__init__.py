"""ledgerflow: keyed, versioned position tables on Spark.

The library keeps account positions as an append-only change log and
derives everything else from it with DataFrame operations: current
values, whole-record snapshots, version history, key-prefix and value
scans, key lookups, binary cell exports, XML message streams, Avro
imports, table reconciliation and date-range chunking.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "settings", "workspace"]
