"""CSV corpus sink and scan.

Files are UTF-8 with a header line; fields are quoted when needed with embedded
quotes doubled (RFC 4180), newlines stay inside quoted fields and no white space
is trimmed. A NULL is written as an empty field and '' as a quoted empty field,
so the two survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's reader takes a quoted empty field for a NULL; this stand-in, made of
# private-use characters, keeps the two apart until the fields are read.
_EMPTY = "\uE000\uE001"

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files under ``path`` (which must not exist yet)."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Read a corpus written by :func:`write_csv` with a declared schema.

    The header must hold every ``required`` column, else this raises before any
    data is read.
    """
    header = spark.read.options(header="true", encoding="UTF-8").csv(path).columns
    missing = [c for c in required if c not in header]
    if missing:
        raise ValueError(f"CSV at {path} lacks required columns {missing}; header is {header}")
    wanted = [f.strip().split(" ")[0] for f in schema.split(",")]
    full = ", ".join(f"`{c}` string" if c not in wanted else
                     next(s.strip() for s in schema.split(",") if s.strip().split(" ")[0] == c)
                     for c in header)
    df = (spark.read.schema(full).options(**_WRITE_OPTIONS).option("multiLine", "true").option("emptyValue", _EMPTY)
          .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
    texts = {c for c, kind in df.dtypes if kind == "string"}
    return df.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
                       for c in wanted])
