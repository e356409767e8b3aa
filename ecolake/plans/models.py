"""Models relating enrolment to the social index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecolake.functions import year_start
from ecolake.operators.regression import ols_fit, predict
from ecolake.plans.enrolment import enrolment_values, index_with_enrolment
from ecolake.plans.index import PRIVATE, syi
from ecolake.settings import job_folder
from ecolake.sources.tables import table_overwrite, table_scan

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def class_size_rows(spark: SparkSession, root: str) -> DataFrame:
    """School-years with pupils per class and the model's features."""
    joined = index_with_enrolment(spark, root).where(
        F.col("pupils").isNotNull() & F.col("n_classes").isNotNull() & (F.col("n_classes") > 0)
    )
    return joined.select(
        (F.col("pupils") / F.col("n_classes")).alias("y"),
        F.col("ips"),
        (F.col("sector") == PRIVATE).cast("double").alias("private"),
        (F.col("school_level") == "college").cast("double").alias("college"),
    )


CLASS_SIZE_TERMS = ("ips", "private", "college")


def class_size_model(spark: SparkSession, root: str) -> DataFrame:
    """Linear model of pupils per class on index, private sector and middle school."""
    rows = class_size_rows(spark, root)
    coef, n = ols_fit(rows, "y", [(t, F.col(t)) for t in CLASS_SIZE_TERMS])
    terms = ["intercept", *CLASS_SIZE_TERMS]
    return spark.createDataFrame([(t, c, n) for t, c in zip(terms, coef)], MODEL_SCHEMA)


# --------------------------------------------------------------------------
# Next-year enrolment forecast
# --------------------------------------------------------------------------

FORECAST_TERMS = ("last_change", "ips", "college")


def pupil_history(spark: SparkSession, root: str) -> DataFrame:
    """Pupils per school-year with the previous two years' values when consecutive.

    ``ips`` is the school's latest index up to that year, ``prev_ips`` up to
    the year before, which is all that is known when a year is forecast.
    """
    hist = enrolment_values(spark, root).where(F.col("pupils").isNotNull()).select(
        "school_level", "uai", "school_year", year_start("school_year").alias("y0"), "pupils"
    )
    idx = syi(spark, root).select("school_level", "uai", "school_year", "ips")
    hist = hist.join(idx, ["school_level", "uai", "school_year"], "left")
    w = Window.partitionBy("school_level", "uai").orderBy("y0")
    known_ips = F.last("ips", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    earlier_ips = F.last("ips", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev = F.when(F.lag("y0").over(w) == F.col("y0") - 1, F.lag("pupils").over(w))
    prev2 = F.when(F.lag("y0", 2).over(w) == F.col("y0") - 2, F.lag("pupils", 2).over(w))
    return hist.select(
        "school_level",
        "uai",
        "school_year",
        "y0",
        "pupils",
        known_ips.alias("ips"),
        earlier_ips.alias("prev_ips"),
        prev.alias("prev_pupils"),
        prev2.alias("prev2_pupils"),
    )


def _features(df: DataFrame, mean_ips: float) -> list:
    last_change = F.coalesce(F.col("prev_pupils") - F.col("prev2_pupils"), F.lit(0))
    return [
        ("last_change", last_change),
        ("ips", F.coalesce(F.col("ips"), F.lit(mean_ips))),
        ("college", (F.col("school_level") == "college").cast("double")),
    ]


def fit_forecast(history: DataFrame) -> tuple[list[float], float]:
    """Fit next-year change in pupils on last year's change, the index and the level.

    Training rows are school-years whose previous year is known; the target is
    the change from it.  Returns the coefficients and the mean index used for
    schools without one.
    """
    mean_ips = history.agg(F.avg("ips")).first()[0] or 0.0
    train = history.where(F.col("prev_pupils").isNotNull())
    # The features describe the year before the target year.
    shifted = train.select(
        (F.col("pupils") - F.col("prev_pupils")).alias("target"),
        F.col("school_level"),
        F.col("prev_ips").alias("ips"),
        F.col("prev_pupils"),
        F.col("prev2_pupils"),
    )
    coef, _ = ols_fit(shifted, "target", _features(shifted, mean_ips))
    return coef, mean_ips


def forecast_next(history: DataFrame, coef: list[float], mean_ips: float) -> DataFrame:
    """Pupils in the year after the newest one, per school enrolled in the newest."""
    newest = history.agg(F.max("y0")).first()[0]
    last = history.where(F.col("y0") == F.lit(newest))
    # At prediction time the "previous" values are the last year and the one before it.
    base = last.select(
        "school_level",
        "uai",
        F.col("school_year").alias("last_year"),
        F.concat((F.col("y0") + 1).cast("string"), F.lit("-"), (F.col("y0") + 2).cast("string")).alias(
            "forecast_year"
        ),
        F.col("pupils").alias("last_pupils"),
        F.col("ips"),
        F.col("pupils").alias("prev_pupils"),
        F.col("prev_pupils").alias("prev2_pupils"),
    )
    feats = [c for _, c in _features(base, mean_ips)]
    change = predict(coef, feats)
    forecast = F.greatest(F.round(F.col("last_pupils") + change), F.lit(0.0)).cast("long")
    return base.select(
        "school_level", "uai", "last_year", "forecast_year", "last_pupils", "ips", forecast.alias("forecast_pupils")
    )


def enrolment_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next school year's pupils per school from its enrolment history and index.

    All forecasts are for the year after the newest one in the tables; schools
    without pupils in the newest year have closed or not reported, and get none.

    The history feeds the mean index, the fit and the forecast, so it is
    written once to the job folder and read back rather than recomputed (or
    cached, which a lost executor would have to rebuild).
    """
    path = f"{job_folder(spark, 'enrolment_forecast', root)}/pupil_history"
    table_overwrite(pupil_history(spark, root), path)
    history = table_scan(spark, path)
    coef, mean_ips = fit_forecast(history)
    return forecast_next(history, coef, mean_ips)
