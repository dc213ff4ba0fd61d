"""Ingest into an insert-if-absent article store.

The store is a Parquet table keyed by link. A merge keeps the first candidate
per link (by an arrival order), drops links the store already holds (an anti
join that reads only the store's link column), numbers the rest after the
store's largest id in arrival order, and appends them. Stored rows are never
rewritten, so replaying a batch, or merging a prefix and then the rest, leaves
the same store as one merge of everything.

The anti join shuffles candidate links against stored links; the store's
``link`` column is the only part of the store read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.labels import dedup_first
from topicloom.operators.sequence import with_row_number

STORE_SCHEMA = ("id bigint, title string, link string, published string, description string, "
                "category string, source string")


def read_store(spark: SparkSession, path: str, schema: str = STORE_SCHEMA) -> DataFrame | None:
    """The store at ``path``, or None when no store has been created there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def create_store(spark: SparkSession, path: str, schema: str = STORE_SCHEMA) -> DataFrame:
    """Open the store at ``path``, creating an empty one first if absent."""
    store = read_store(spark, path, schema)
    if store is None:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        store = spark.read.schema(schema).parquet(path)
    return store


def first_per_key(candidates: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """First candidate per ``key`` value in ``order`` (an aggregate, so a hot key
    such as '' is collapsed on the map side)."""
    c = candidates.withColumn("_arrival", F.struct(*order))
    out = dedup_first(c, key, "_arrival", [k for k in keep if k not in order] + order)
    return out.drop("_arrival")


def new_rows(store: DataFrame, firsts: DataFrame, key: str, id_col: str, order: list[str]) -> DataFrame:
    """Candidates whose key the store lacks, numbered after the store's max id."""
    fresh = firsts.join(store.select(key), key, "left_anti")
    start = store.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    numbered = with_row_number(fresh, [F.col(c) for c in order], "_seq", start=0)
    return numbered.withColumn(id_col, F.col("_seq") + start + 1).drop("_seq")


def merge(spark: SparkSession, path: str, candidates: DataFrame, key: str, order: list[str],
          columns: list[str], id_col: str = "id", schema: str = STORE_SCHEMA) -> DataFrame:
    """Append unseen keys of ``candidates`` to the store at ``path``.

    Returns the appended rows, read back from the store (ids above the
    store's previous maximum), for logging per source."""
    store = create_store(spark, path, schema)
    before = store.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    firsts = first_per_key(candidates, key, order, [c for c in columns if c not in (id_col, key)])
    new_rows(store, firsts, key, id_col, order).select(*columns).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).where(F.col(id_col) > before)


def null_text_as_empty(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c)
                       for c in df.columns])
