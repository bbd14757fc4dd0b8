"""The report's headline figures after every load day, kept current from new rows alone.

Each load sums its own rows into small cells: per load day the whole table, and every widget, state,
partner and creation week. Cells of different loads add up, so the figures of any day follow from
the cells without going back to earlier exports, in whatever order the files landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators.overview import DEFAULT_TARGET
from leadscope.operators.segments import scenario_dimensions
from leadscope.operators.trends import trend_summary
from leadscope.session import committed_runs, new_run_dir

WHOLE, WEEK = "All", "Week"
COUNTS = ("Rows", "Ids", "GoodLeads", "BadLeads", "ClosedLeads")
CELL_SCHEMA = "LoadDay date, Dimension string, Segment string, " + ", ".join(f"{c} bigint" for c in COUNTS)


def load_cells(leads: DataFrame) -> DataFrame:
    """Enriched leads summed per LoadDay and segment; the segment of the whole table is empty text."""
    named = [(WHOLE, F.lit("")), (WEEK, F.col("YearWeek")), *((d.name, F.col(d.column)) for d in scenario_dimensions())]
    pairs = F.array(*[F.struct(F.lit(name).alias("Dimension"), c.alias("Segment")) for name, c in named])
    return (
        leads.select(F.to_date("FileModified").alias("LoadDay"), "VendorLeadID", "IsGood", "IsBad", "IsClosed", F.inline(pairs))
        .where(F.col("Segment").isNotNull())
        .groupBy("LoadDay", "Dimension", "Segment")
        .agg(
            F.count("*").alias("Rows"),
            F.count("VendorLeadID").alias("Ids"),
            F.sum("IsGood").alias("GoodLeads"),
            F.sum("IsBad").alias("BadLeads"),
            F.sum("IsClosed").alias("ClosedLeads"),
        )
    )


def add_load(leads: DataFrame, summaries_dir: str, load_id: str) -> None:
    """Adds the enriched rows of one load to the summaries; a load that is already in counts once.

    ``load_id`` names the load and stays the same when it is repeated, for example after a stop.
    """
    folder = f"{summaries_dir}/load={load_id}"
    if not committed_runs(leads.sparkSession, folder):
        load_cells(leads).write.parquet(new_run_dir(folder))


def summed_loads(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """The cells of all loads, added up."""
    # Two runs that added the same load at one time hold the same cells: the first counts.
    loads = {run.rsplit("/", 1)[0]: run for run in reversed(committed_runs(spark, f"{summaries_dir}/load=*"))}
    cells = spark.read.schema(CELL_SCHEMA).parquet(*loads.values()) if loads else spark.createDataFrame([], CELL_SCHEMA)
    return cells.groupBy("LoadDay", "Dimension", "Segment").agg(*[F.sum(c).alias(c) for c in COUNTS])


def figures_by_load_day(cells: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """One row per load day: its NewRows, and the report's figures over all rows landed by then.

    Counts and rates, the best partner, state and widget, how many of each reach the target at the
    minimum samples, and the number of weeks with the direction of their trend.
    """
    in_time = Window.partitionBy("Dimension", "Segment").orderBy("LoadDay")
    running = cells.withColumns({"NewRows": F.col("Rows"), "_next": F.lead("LoadDay").over(in_time), **{c: F.sum(c).over(in_time) for c in COUNTS}})
    whole = running.where(F.col("Dimension") == WHOLE).select("LoadDay", "NewRows", *COUNTS)

    # A segment's sums hold until its next load day. Every day is listed, and those without a load drop
    # out at the end: the list is bounded by segments times calendar days and never leaves its task unsummed.
    last = whole.agg(F.max("LoadDay")).scalar()
    days = F.sequence(F.col("LoadDay"), F.coalesce(F.date_sub("_next", 1), last))
    daily = running.where(F.col("Dimension") != WHOLE).withColumn("LoadDay", F.explode(days))
    rate = lf.rate_percent(F.col("GoodLeads"), F.col("Ids"))

    segments = {d.name: d.min_sample for d in scenario_dimensions()}
    is_in = lambda name: F.col("Dimension") == name
    best = lambda name: F.min_by(F.when(is_in(name), F.col("Segment")), F.when(is_in(name), F.struct(-F.col("_share"), F.col("Segment"))))
    above = lambda name: F.count_if(is_in(name) & (F.col("Ids") >= segments[name]) & (rate >= F.lit(float(target))))
    by_day = (
        daily.where(F.col("Dimension") != WEEK)
        .withColumn("_share", F.col("GoodLeads") / F.col("Rows"))
        .groupBy("LoadDay")
        .agg(
            *[best(name).alias(f"Best{name}") for name in ("Partner", "State", "Widget")],
            *[above(name).alias(f"{name}sAboveTarget") for name in ("Widget", "State", "Partner")],
        )
    )
    number = F.row_number().over(Window.partitionBy("LoadDay").orderBy("Segment")) - 1
    weekly = daily.where(F.col("Dimension") == WEEK).select("LoadDay", rate.alias("QualityRate"), number.alias("WeekNumber"))
    trends = trend_summary(weekly, ["LoadDay"]).select("LoadDay", "Weeks", "Direction")
    figures = whole.join(by_day, "LoadDay", "left").join(trends, "LoadDay", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return figures.select(
        "LoadDay",
        "NewRows",
        F.col("Rows").alias("TotalLeads"),
        "GoodLeads",
        "BadLeads",
        "ClosedLeads",
        lf.rate_percent(F.col("GoodLeads"), F.col("Rows")).alias("QualityRate"),
        lf.rate_percent(F.col("ClosedLeads"), F.col("Rows")).alias("ClosedRate"),
        "BestPartner",
        "BestState",
        "BestWidget",
        *[count(f"{name}sAboveTarget") for name in ("Widget", "State", "Partner")],
        count("Weeks"),
        F.coalesce("Direction", F.lit("STABLE")).alias("Direction"),
    )
