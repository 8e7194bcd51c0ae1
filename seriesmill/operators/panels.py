"""Panels: member series aligned on date into one modelling table per panel.

Data stays long, keyed by ``(panel_id, series_id, date)``, until the single
``groupBy(panel_id, date)`` that aligns it; that one aggregation replaces an
N-way chain of inner joins, so the plan does not grow with the panel width.
A panel's membership is a small table joined to the member rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.ema import ema as ema_op

# Panels of one series that are served by one copy of its rows.
PANELS_PER_COPY = 64


def distinct_members(panel_members: DataFrame) -> DataFrame:
    """Membership rows counted once: ``panel_id, series_id, role``."""
    return panel_members.select("panel_id", "series_id", "role").dropDuplicates()


def panel_targets(members: DataFrame) -> DataFrame:
    """The target series of each panel (the least series_id if several are named)."""
    return (members.where(F.col("role") == "target").groupBy("panel_id")
            .agg(F.min("series_id").alias("target_id")))


def member_rows(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Each member's rows per panel: ``panel_id, series_id, date, value``.

    ``rows`` holds every series' rows as ``series_id, date, value``. A series
    in two panels appears once per panel. The panels of a widely shared series
    are dealt to several copies of its rows, so that no task has to produce them all.
    """
    ids = members.select("panel_id", "series_id").dropDuplicates()
    copies = ids.groupBy("series_id").agg(F.ceil(F.count("*") / PANELS_PER_COPY).alias("_copies"))
    dealt = ids.join(copies, "series_id").select(
        "panel_id", "series_id", F.pmod(F.xxhash64("panel_id"), F.col("_copies")).alias("_copy"))
    copied = rows.join(copies, "series_id").select(
        "series_id", "date", "value", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)).alias("_copy"))
    return dealt.join(copied, ["series_id", "_copy"]).select("panel_id", "series_id", "date", "value")


def member_spans(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Per panel member: first and last date of its rows (null when it has none)."""
    ids = members.select("panel_id", "series_id").dropDuplicates()
    spans = rows.groupBy("series_id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return ids.join(spans, "series_id", "left")


def common_start(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Per panel: member counts, the latest first date among members with rows, and which member sets it."""
    spans = member_spans(members, rows)
    return (spans.groupBy("panel_id").agg(
        F.countDistinct("series_id").alias("members"),
        F.count("first_date").alias("members_with_rows"),
        F.max("first_date").alias("common_start"),
        # Latest first date wins, then the least series_id; members without rows come last.
        F.min_by("series_id", F.struct(F.col("first_date").isNull(), -F.unix_date(F.col("first_date")),
                                       F.col("series_id"))).alias("_lim"))
        .select("panel_id", F.col("members").cast("bigint"), F.col("members_with_rows").cast("bigint"),
                "common_start",
                F.when(F.col("common_start").isNotNull(), F.col("_lim")).alias("limiting_series")))


def trim_to_common_start(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Member rows on or after their panel's common start: ``panel_id, series_id, date, value``."""
    starts = common_start(members, rows).select("panel_id", "common_start")
    return (member_rows(members, rows).join(starts, "panel_id")
            .where(F.col("date") >= F.col("common_start")).drop("common_start"))


def _member_counts(members: DataFrame) -> DataFrame:
    return members.groupBy("panel_id").agg(F.countDistinct("series_id").alias("members"))


def align_series(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Dates on which every member of the panel has a row: ``panel_id, date, members, null_values``.

    A row with a null value counts as present. Weekends are kept.
    """
    trimmed = trim_to_common_start(members, rows)
    per_day = trimmed.groupBy("panel_id", "date").agg(
        F.countDistinct("series_id").alias("_present"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
    return (per_day.join(_member_counts(members), "panel_id")
            .where(F.col("_present") == F.col("members"))
            .select("panel_id", "date", F.col("members").cast("bigint"),
                    F.col("null_values").cast("bigint")))


def model_dataset(members: DataFrame, rows: DataFrame, span: float = 30) -> DataFrame:
    """Each panel's weekday modelling table: ``panel_id, date, features, target, target_ema``.

    ``target_ema`` is the moving average of the target over all its rows,
    every calendar day, before trimming or weekend removal, so a Friday counts
    three times. The table holds dates on or after the common start, Monday to
    Friday, on which every member has a row; ``features`` maps each feature's
    series_id to its value, nulls kept.
    """
    targets = panel_targets(members)
    mrows = (member_rows(members, rows)
             .join(targets, "panel_id", "left")
             .withColumn("_is_target", F.col("series_id") == F.col("target_id")))
    starts = common_start(members, rows).select("panel_id", "common_start")
    feature = ~F.coalesce(F.col("_is_target"), F.lit(False))
    aligned = (mrows.join(starts, "panel_id")
               .where(F.col("date") >= F.col("common_start"))
               .where(F.weekday("date") < 5)
               .groupBy("panel_id", "date").agg(
                   F.countDistinct("series_id").alias("_present"),
                   F.map_from_entries(F.collect_list(
                       F.when(feature, F.struct(F.col("series_id"), F.col("value"))))).alias("features"),
                   F.max(F.when(F.col("_is_target"), F.col("value"))).alias("target")))
    aligned = (aligned.join(_member_counts(members), "panel_id")
               .where(F.col("_present") == F.col("members")).drop("_present", "members"))
    target_rows = mrows.where("_is_target").select("panel_id", "date", "value")
    smoothed = ema_op(target_rows, value="value", span=span, keys=["panel_id"], out="target_ema")
    return (aligned.join(smoothed.select("panel_id", "date", "target_ema"), ["panel_id", "date"], "left")
            .select("panel_id", "date", "features", "target", "target_ema"))


def features_and_target(members: DataFrame) -> DataFrame:
    """Column order per panel: features by series_id, then ``target_ema``, then the target."""
    targets = panel_targets(members)
    feats = (members.where(F.col("role") == "feature").select("panel_id", F.col("series_id").alias("name"))
             .dropDuplicates().join(targets, "panel_id", "left_semi"))
    w = Window.partitionBy("panel_id").orderBy("name")
    feats = feats.withColumn("position", F.row_number().over(w))
    n_feats = feats.groupBy("panel_id").agg(F.count("*").alias("_n"))
    ema_row = (targets.join(n_feats, "panel_id", "left")
               .select("panel_id", (F.coalesce("_n", F.lit(0)) + 1).alias("position"),
                       F.lit("target_ema").alias("name")))
    target_row = (targets.join(n_feats, "panel_id", "left")
                  .select("panel_id", (F.coalesce("_n", F.lit(0)) + 2).alias("position"),
                          F.col("target_id").alias("name"), F.lit("target").alias("role")))
    return (feats.select("panel_id", "position", "name", F.lit("feature").alias("role"))
            .unionByName(ema_row.withColumn("role", F.lit("feature")))
            .unionByName(target_row)
            .select("panel_id", F.col("position").cast("int"), "name", "role"))


def panel_coverage(members: DataFrame, rows: DataFrame, dataset: DataFrame) -> DataFrame:
    """Per panel: member counts, the panel's date span, and the member whose rows end first."""
    spans = member_spans(members, rows)
    per_panel = spans.groupBy("panel_id").agg(
        F.countDistinct("series_id").alias("members"),
        F.count(F.when(F.col("first_date").isNull(), 1)).alias("missing"),
        F.min_by(F.struct("series_id", "last_date"),
                 F.struct(F.col("last_date").isNull(), F.col("last_date"), F.col("series_id"))).alias("_end"))
    sizes = dataset.groupBy("panel_id").agg(F.count("*").alias("rows"), F.min("date").alias("first_date"),
                                            F.max("date").alias("last_date"))
    return (per_panel.join(sizes, "panel_id", "left")
            .select("panel_id", F.col("members").cast("bigint"), F.col("missing").cast("bigint"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "first_date", "last_date",
                    F.when(F.col("_end.last_date").isNotNull(), F.col("_end.series_id")).alias("earliest_end_member"),
                    F.col("_end.last_date").alias("earliest_end")))


def wide_column_names(series_spec: DataFrame, members: DataFrame, panel_id: str) -> DataFrame:
    """Column names of a panel's wide export: six bar columns per bar member, the prefix otherwise."""
    bar_suffixes = ["open", "high", "low", "close", "volume", "high-low"]
    spec = series_spec.select("series_id", "feed", "prefix")
    ids = members.where(F.col("panel_id") == panel_id).select("series_id").dropDuplicates()
    joined = ids.join(spec, "series_id")
    names = F.when(F.col("feed") == "bars",
                   F.array(*[F.concat(F.col("prefix"), F.lit(f" {s}")) for s in bar_suffixes])
                   ).otherwise(F.array(F.col("prefix")))
    return joined.select(F.explode(names).alias("column_name")).dropDuplicates()


# Words whose appearance in a wide column name drops the column from the export.
DROP_WORDS = ["high", "low", "close", "volume"]


def drop_by_pattern(columns: DataFrame, words: list[str] | None = None) -> DataFrame:
    """``column_name, kept``: kept is false when the name contains any word (case-sensitive)."""
    words = words or DROP_WORDS
    hit = F.lit(False)
    for w in words:
        hit = hit | F.col("column_name").contains(w)
    return columns.select("column_name", (~hit).alias("kept"))
