"""What each quality driver does to the odds of a good lead, all other drivers held equal.

Widgets, partners and states come mixed: a weak partner may only have bought weak widgets. One
logistic regression over all drivers separates them. Leads are first summed into distinct
combinations of values, which enter the fit with their number of rows as weight.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope import functions as lf
from leadscope.operators.hygiene import SHEET_ROW_KEY, dealt_evenly
from leadscope.session import materialize

DRIVERS = ("WidgetName_Clean", "Partner", "State", "DebtBracket", "AddressScore", "PhoneScore", "IsCallCenter", "IsBranded")
MAX_ITERATIONS = 1000
#: The fit ends when a step lowers the summed loss by less than about this, or by no more than doubles can tell.
LEAST_GAIN, LEAST_RATIO = 1e-5, 1e-14

_EFFECTS = T.StructType([T.StructField("Driver", T.StringType()), T.StructField("key", T.StringType()), T.StructField("effect", T.DoubleType())])


def independent_driver_effects(leads: DataFrame) -> DataFrame:
    """Per driver and value, null included: Rows, GoodRate and OddsRatio.

    Every value has an effect on the log-odds of a good lead; the constant and the effects minimise
    the summed logistic loss plus half the sum of the squared effects, which pulls rare values
    towards an OddsRatio of 1. Copies of a sheet row count once. If all leads are good, or none is,
    every OddsRatio is 1. An empty table gives no rows. The fit holds one number for each value.
    """
    once = dealt_evenly(leads.select(*SHEET_ROW_KEY, "IsGood", *DRIVERS)).distinct()
    # A leading mark tells a missing value from an empty text.
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")).alias(c)
    cells = materialize(once.select("IsGood", *map(key, DRIVERS)).groupBy("IsGood", *DRIVERS).agg(F.count("*").cast("double").alias("weight")))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("Driver"), F.col(c).alias("key")) for c in DRIVERS]))
    rows = (
        cells.select("IsGood", "weight", values)
        .groupBy("Driver", "key")
        .agg(F.sum("weight").cast("bigint").alias("Rows"), F.sum(F.col("weight") * F.col("IsGood")).alias("good"))
    )
    total, good = cells.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("IsGood"))).first()
    effects = _fit(cells, total) if total and 0 < good < total else []
    fitted = cells.sparkSession.createDataFrame(effects, _EFFECTS)
    return rows.join(fitted, ["Driver", "key"], "left").select(
        "Driver",
        F.when(F.col("key") != "-", F.expr("substring(key, 2)")).alias("Value"),
        "Rows",
        lf.rate_percent(F.col("good"), F.col("Rows")).alias("GoodRate"),
        F.exp(F.coalesce("effect", F.lit(0.0))).alias("OddsRatio"),
    )


def _fit(cells: DataFrame, total: float) -> list[tuple[str, str, float]]:
    places, vectors = [f"{c}_place" for c in DRIVERS], [f"{c}_vector" for c in DRIVERS]
    # The fit minimises the mean loss, so the penalty is divided by the number of leads too.
    regression = LogisticRegression(
        labelCol="IsGood",
        weightCol="weight",
        regParam=1.0 / total,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=max(LEAST_GAIN / total, LEAST_RATIO),
    )
    steps = [
        StringIndexer(inputCols=list(DRIVERS), outputCols=places, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=places, outputCols=vectors, dropLast=False),
        VectorAssembler(inputCols=vectors, outputCol="features"),
        regression,
    ]
    model = Pipeline(stages=steps).fit(cells)
    names = [(driver, label) for driver, labels in zip(DRIVERS, model.stages[0].labelsArray) for label in labels]
    return [(driver, label, float(x)) for (driver, label), x in zip(names, model.stages[-1].coefficients.toArray())]
