"""Relational imports over JDBC into Avro data files.

The source database evaluates the query (Spark sends it as a subquery), so
filters written in the SQL never bring unmatched rows over the network.
A split import runs the query once per split, in parallel tasks, with
disjoint conditions on the split column that together cover every value,
NULL included; for a text column the conditions are ranges between
boundary values sampled from the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.avro import read_avro, upper_case_fields, write_avro


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def split_conditions(column: str, boundaries: Sequence[str]) -> list[str]:
    """Disjoint SQL conditions covering every value of a text column.

    ``boundaries`` must be distinct and in the order in which the database
    compares text, which may not be Python's; ``n`` boundaries give
    ``n + 2`` conditions: below the first, between neighbours, from the
    last on, and NULL.
    """
    bounds = list(boundaries)
    if len(set(bounds)) < len(bounds):
        raise ValueError("boundaries must be distinct")
    if not bounds:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    conds = [f"{column} < {_quote(bounds[0])}"]
    conds += [f"{column} >= {_quote(lo)} AND {column} < {_quote(hi)}" for lo, hi in zip(bounds, bounds[1:])]
    conds.append(f"{column} >= {_quote(bounds[-1])}")
    conds.append(f"{column} IS NULL")
    return conds


def read_query(
    spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """The result of ``query`` as evaluated by the source database."""
    return spark.read.format("jdbc").options(url=url, query=query, **dict(properties or {})).load()


def read_query_split(
    spark: SparkSession,
    url: str,
    query: str,
    column: str,
    splits: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The result of ``query`` read in parallel, one task per condition.

    Boundaries are ``splits - 1`` quantiles of the column, computed by the
    source database over its distinct values, so the driver receives at
    most ``splits`` values whatever the table size.
    """
    if splits < 1:
        raise ValueError("splits must be at least 1")
    props = dict(properties or {})
    bounds: list[str] = []
    if splits > 1:
        ranked = (
            f"SELECT {column} AS v, ROW_NUMBER() OVER (ORDER BY {column}) AS r, COUNT(*) OVER () AS n "
            f"FROM (SELECT DISTINCT {column} FROM ({query}) q WHERE {column} IS NOT NULL) d"
        )
        picks = " OR ".join(f"r = FLOOR(n * {i} / {splits}) + 1" for i in range(1, splits))
        sample = read_query(spark, url, f"SELECT v, r FROM ({ranked}) t WHERE {picks}", props)
        bounds = [row[0] for row in sorted(sample.collect(), key=lambda row: row[1])]
    table = f"({query}) import_source"
    return spark.read.jdbc(url, table, predicates=split_conditions(column, bounds), properties=props)


def import_query_to_avro(
    spark: SparkSession,
    url: str,
    query: str,
    target: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import a query result into Avro files at ``target`` (upper-case
    field names) and return what was written. Failures raise."""
    write_avro(upper_case_fields(read_query(spark, url, query, properties)), target)
    return read_avro(spark, target)


def import_split_to_avro(
    spark: SparkSession,
    url: str,
    query: str,
    column: str,
    splits: int,
    target: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Split import of a query result into Avro files at ``target``."""
    df = read_query_split(spark, url, query, column, splits, properties)
    write_avro(upper_case_fields(df), target)
    return read_avro(spark, target)
