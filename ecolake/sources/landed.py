"""Landed source tables and their declared schemas.

Sources are read with a declared schema, never inferred, so a code such as
``01`` keeps its zero and the published index stays text until it is parsed
on purpose.  Parquet readers then prune columns and push filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("school_year", _S),
        T.StructField("academy", _S),
        T.StructField("dept_code", _S),
        T.StructField("department", _S),
        T.StructField("uai", _S),
        T.StructField("school_name", _S),
        T.StructField("commune_code", _S),
        T.StructField("commune_name", _S),
        T.StructField("sector", _S),
        T.StructField("headcount", _L),
        T.StructField("ips", _S),
    ]
)

_ENROLMENT_HEAD = [
    T.StructField("school_year", _S),
    T.StructField("uai", _S),
    T.StructField("academy", _S),
    T.StructField("dept_code", _S),
    T.StructField("department", _S),
    T.StructField("commune_name", _S),
    T.StructField("denomination", _S),
    T.StructField("patronym", _S),
    T.StructField("sector", _S),
    T.StructField("n_classes", _L),
    T.StructField("pupils", _L),
]

# Grade columns per school level, in table order.
PRIMARY_GRADES = ("ps", "ms", "gs", "cp", "ce1", "ce2", "cm1", "cm2")
MIDDLE_GRADES = ("6e", "5e", "4e", "3e")
GRADES = {"ecole": PRIMARY_GRADES, "college": MIDDLE_GRADES}

PRIMARY_ENROLMENT_SCHEMA = T.StructType(
    _ENROLMENT_HEAD
    + [T.StructField(f"pupils_{g}", _L) for g in PRIMARY_GRADES]
    + [T.StructField("pupils_ulis", _L)]
)
MIDDLE_ENROLMENT_SCHEMA = T.StructType(
    _ENROLMENT_HEAD
    + [T.StructField(f"pupils_{g}", _L) for g in MIDDLE_GRADES]
    + [T.StructField("pupils_ulis", _L)]
)

GRADE_CLASSES_SCHEMA = T.StructType(
    [
        T.StructField("school_year", _S),
        T.StructField("uai", _S),
        T.StructField("level", _S),
        T.StructField("grades", T.ArrayType(_S)),
        T.StructField("n_classes", _L),
        T.StructField("pupils", _L),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", _L),
        T.StructField("topic", _S),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("msg_offset", _L),
        T.StructField("msg_key", _S),
        T.StructField("payload", _S),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

SCHEMAS = {
    "ips_ecole": INDEX_SCHEMA,
    "ips_college": INDEX_SCHEMA,
    "effectifs_ecole": PRIMARY_ENROLMENT_SCHEMA,
    "effectifs_college": MIDDLE_ENROLMENT_SCHEMA,
    "classes_par_niveau": GRADE_CLASSES_SCHEMA,
    "enrolment_feed": FEED_SCHEMA,
}

# The two school levels and the landed tables that describe them.
LEVELS = ("ecole", "college")
INDEX_TABLE = {"ecole": "ips_ecole", "college": "ips_college"}
ENROLMENT_TABLE = {"ecole": "effectifs_ecole", "college": "effectifs_college"}
SOURCE_TABLES = ("ips_ecole", "effectifs_ecole", "ips_college", "effectifs_college")


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(landed_path(root, name))


def load_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four school source tables, keyed by name."""
    return {name: load(spark, root, name) for name in SOURCE_TABLES}
