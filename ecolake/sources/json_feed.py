"""JSON payloads of the enrolment feed, and JSON files in general.

Each feed message carries a JSON object::

    {"uai", "school_year", "level": "ecole"|"college", "op": "upsert"|"delete",
     "classes": int, "pupils": {grade: int}, "comment"?}

Each field is read with its declared type (JVM side, no Python worker); one
that doesn't fit becomes null, and only payloads that are not a JSON object
are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_FIELDS = {
    "uai": "string",
    "school_year": "string",
    "level": "string",
    "op": "string",
    "pupils": "map<string,bigint>",
    "comment": "string",
}


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with the payload parsed into ``p`` and a validity flag ``valid``.

    A payload is valid if it is one JSON object and nothing else.  ``classes``
    is a JSON integer or a string of digits, else null.
    """
    # As the only element of an array, so that text after the object is an error.
    parsed = feed.withColumn("_v", F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]"))))
    alone = F.try_variant_get("_v", "$[1]", "variant").isNull()
    kind = F.schema_of_variant(F.try_variant_get("_v", "$[0].classes", "variant"))
    classes = F.try_variant_get("_v", "$[0].classes", "string")
    whole = (kind == "BIGINT") | ((kind == "STRING") & classes.rlike("^[0-9]+$"))
    fields = [F.try_variant_get("_v", f"$[0].{name}", kind_).alias(name) for name, kind_ in PAYLOAD_FIELDS.items()]
    return parsed.select(
        *feed.columns,
        F.struct(*fields, F.when(whole, classes.try_cast("bigint")).alias("classes")).alias("p"),
        F.coalesce(F.schema_of_variant("_v").startswith("ARRAY<OBJECT<") & alone, F.lit(False)).alias("valid"),
    )


def json_feed_scan(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into typed payload rows and a quarantine of bad payloads.

    Returns ``(rows, quarantine)``.  ``rows`` has msg_id, uai, school_year,
    level, op, classes, pupils and comment; ``quarantine`` has msg_id and the
    raw payload text.
    """
    parsed = parsed_feed(feed)
    rows = parsed.where("valid").select(
        "msg_id",
        F.col("p.uai").alias("uai"),
        F.col("p.school_year").alias("school_year"),
        F.col("p.level").alias("level"),
        F.col("p.op").alias("op"),
        F.col("p.classes").alias("classes"),
        F.col("p.pupils").alias("pupils"),
        F.col("p.comment").alias("comment"),
    )
    quarantine = parsed.where(~F.col("valid")).select("msg_id", F.col("payload").alias("raw_payload"))
    return rows, quarantine


def json_scan(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False
) -> DataFrame:
    """Read JSON lines (or, with ``multiline``, whole-file JSON arrays) with a schema."""
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)
