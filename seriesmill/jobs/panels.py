"""Jobs that build the modelling panels from the refreshed member series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.jobs.refresh import (STAGE_BAR_SERIES_SQL, STAGE_MACRO_OBSERVATIONS_SQL, STAGE_RATE_FULL_RELOAD_SQL,
                                     refreshed_members)
from seriesmill.operators import panels as PN
from seriesmill.session import checkpoint_root, new_run_id
from seriesmill.sources.snapshots import SnapshotStore
from seriesmill.sources.tables import Tables


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return PN.distinct_members(Tables(spark, data_dir).panel_members)


def build_model_dataset(spark: SparkSession, data_dir: str, span: float = 30,
                        rows: DataFrame | None = None) -> DataFrame:
    """The panel rows computed lazily (nothing written).

    ``rows`` are the refreshed member rows ``series_id, date, value``; by
    default the refresh is computed from the tables.
    """
    rows = refreshed_members(spark, data_dir) if rows is None else rows
    return PN.model_dataset(_members(spark, data_dir), rows, span)


def write_model_dataset(spark: SparkSession, panel: DataFrame, root: str | None = None,
                        run_id: str | None = None) -> str:
    """Write the panel table as a snapshot, ``date`` first, one folder per panel."""
    store = SnapshotStore(spark, root or f"{checkpoint_root(spark)}/curated")
    out = panel.select("date", "panel_id", "features", "target", "target_ema")
    return store.write("model_dataset", out, run_id or new_run_id(), partition_by=["panel_id"],
                       sort_within=["panel_id", "date"])


def model_dataset(spark: SparkSession, data_dir: str, span: float = 30,
                  rows: DataFrame | None = None) -> DataFrame:
    """Each panel's weekday modelling table, written with ``date`` first and read back.

    Reading the written table back cuts the lineage of the refresh, so every
    consumer starts from the stored panel.
    """
    panel = build_model_dataset(spark, data_dir, span, rows)
    path = write_model_dataset(spark, panel)
    return spark.read.schema(panel.schema).parquet(path).select("panel_id", "date", "features", "target", "target_ema")


def common_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel, the latest first date among members with rows and the member that sets it."""
    return PN.common_start(_members(spark, data_dir), refreshed_members(spark, data_dir))


def trim_to_common_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's rows on or after its panel's common start."""
    return PN.trim_to_common_start(_members(spark, data_dir), refreshed_members(spark, data_dir))


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel, the dates on which every member has a row."""
    return PN.align_series(_members(spark, data_dir), refreshed_members(spark, data_dir))


def features_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's column order: features, then the target's moving average, then the target."""
    return PN.features_and_target(_members(spark, data_dir))


def drop_by_pattern(spark: SparkSession, data_dir: str, panel_id: str = "pnl-core",
                    words: list[str] | None = None) -> DataFrame:
    """Which wide export columns of a panel are dropped because their name contains a word."""
    t = Tables(spark, data_dir)
    columns = PN.wide_column_names(t.series_spec, PN.distinct_members(t.panel_members), panel_id)
    return PN.drop_by_pattern(columns, words)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel, its date span and the member whose rows end first."""
    members = _members(spark, data_dir)
    rows = refreshed_members(spark, data_dir)
    return PN.panel_coverage(members, rows, PN.model_dataset(members, rows))


# Reference SQL (DuckDB) for the column-order and column-pattern jobs.
FEATURES_AND_TARGET_SQL = """
with m as (select distinct panel_id, series_id, role from panel_members),
t as (select panel_id, min(series_id) as target_id from m where role = 'target' group by panel_id),
f as (select distinct m.panel_id, m.series_id as name from m join t using (panel_id) where m.role = 'feature'),
nf as (select t.panel_id, count(f.name) as n from t left join f using (panel_id) group by t.panel_id)
select panel_id, row_number() over (partition by panel_id order by name)::int as position, name,
       'feature' as role from f
union all select panel_id, (n + 1)::int, 'target_ema', 'feature' from nf
union all select t.panel_id, (nf.n + 2)::int, t.target_id, 'target' from t join nf using (panel_id)
"""

DROP_BY_PATTERN_SQL = """
with m as (select distinct s.series_id, s.feed, s.prefix from panel_members p
           join series_spec s using (series_id) where p.panel_id = 'pnl-core'),
c as (select distinct prefix || ' ' || suffix as column_name from m,
        (values ('open'), ('high'), ('low'), ('close'), ('volume'), ('high-low')) v(suffix)
      where feed = 'bars'
      union select distinct prefix from m where feed <> 'bars')
select column_name, not (column_name like '%high%' or column_name like '%low%'
                         or column_name like '%close%' or column_name like '%volume%') as kept
from c
"""


# Reference SQL (DuckDB) for the panel jobs: member rows are the refreshed rows of the three
# recipes (a bar member contributes its open), joined to the distinct panel memberships.
_MEMBER_ROWS_SQL = ("with refreshed as (select series_id, date, open as value from (" + STAGE_BAR_SERIES_SQL + ")"
                    " union all select series_id, date, value from (" + STAGE_MACRO_OBSERVATIONS_SQL + ")"
                    " union all select series_id, date, value from (" + STAGE_RATE_FULL_RELOAD_SQL + ")),"
                    r"""
members as (select distinct panel_id, series_id from panel_members),
spans as (select m.panel_id, m.series_id, min(r.date) as first_date
          from members m left join refreshed r using (series_id) group by m.panel_id, m.series_id),
starts as (select panel_id, max(first_date) as common_start from spans group by panel_id),
trimmed as (select m.panel_id, m.series_id, r.date, r.value
            from members m join refreshed r using (series_id) join starts s using (panel_id)
            where r.date >= s.common_start)
""")

COMMON_START_SQL = _MEMBER_ROWS_SQL + r"""
select p.panel_id, count(distinct p.series_id)::bigint as members, count(p.first_date)::bigint as members_with_rows,
       s.common_start, min(p.series_id) filter (where p.first_date = s.common_start) as limiting_series
from spans p join starts s using (panel_id) group by p.panel_id, s.common_start
"""

TRIM_TO_COMMON_START_SQL = _MEMBER_ROWS_SQL + "select panel_id, series_id, date, value from trimmed"

ALIGN_SERIES_SQL = _MEMBER_ROWS_SQL + r"""
, sizes as (select panel_id, count(*) as members from members group by panel_id)
select t.panel_id, t.date, z.members::bigint as members, count(*) filter (where t.value is null)::bigint as null_values
from trimmed t join sizes z using (panel_id)
group by t.panel_id, t.date, z.members
having count(distinct t.series_id) = z.members
"""
