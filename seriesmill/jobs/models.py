"""Training, tuning, scoring and reporting jobs of the boosted-tree panel models.

Every job starts from the stored panel table, splits off the last rows of each
panel as the test set, scales features with training statistics and then
fits per panel (see :mod:`seriesmill.operators.boosting`). Fitted models are
written as node tables, one folder per panel, before anything reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.jobs.evaluation import FOLDS, HOLDOUT, corrected_test_rows, split_panel, test_errors
from seriesmill.jobs.panels import model_dataset
from seriesmill.operators import boosting as B
from seriesmill.operators import evaluation as E
from seriesmill.schemas import PARAM_GRID
from seriesmill.session import checkpoint_root, materialize, new_run_id
from seriesmill.sources.snapshots import SnapshotStore
from seriesmill.sources.tables import Tables

# Candidate id given to the deployed settings when they are scored on folds.
DEPLOYED_ID = 0


class ShortPanelError(ValueError):
    """A panel has no more rows than the test set, so nothing is left to train on."""


def _panel_sizes(panel: DataFrame) -> DataFrame:
    return panel.groupBy("panel_id").agg(F.count("*").alias("rows"))


def short_panel_errors(panel: DataFrame, n: int = HOLDOUT) -> DataFrame:
    """One error row ``panel_id, step, error`` for each panel that has no training rows."""
    return _panel_sizes(panel).where(F.col("rows") <= n).select(
        "panel_id", F.lit("model_results").alias("step"),
        F.concat(F.lit("panel has "), F.col("rows").cast("string"),
                 F.lit(f" rows; more than {n} are needed to train")).alias("error"))


def long_panels(panel: DataFrame, n: int = HOLDOUT, on_short: str = "raise") -> DataFrame:
    """Panel rows of panels with more than ``n`` rows.

    With ``on_short="raise"`` shorter panels raise :class:`ShortPanelError`,
    whose message names the first ten; with ``"skip"`` they are left out
    (:func:`short_panel_errors` lists them).
    """
    sizes = _panel_sizes(panel)
    if on_short == "raise":
        short = sizes.where(F.col("rows") <= n).orderBy("panel_id").limit(10).collect()
        if short:
            listing = ", ".join(f"{r['panel_id']} ({r['rows']} rows)" for r in short)
            raise ShortPanelError(
                f"panels need more than {n} rows to keep training rows after the test split: {listing}")
    return panel.join(sizes.where(F.col("rows") > n).select("panel_id"), "panel_id", "left_semi")


def prepared_design(spark: SparkSession, data_dir: str, n: int = HOLDOUT, on_short: str = "skip",
                    panel: DataFrame | None = None) -> DataFrame:
    """The scaled design rows of every long-enough panel, written once for the fits.

    ``panel`` is the stored panel table; by default it is built from the tables.
    """
    checkpoint_root(spark)
    panel = model_dataset(spark, data_dir) if panel is None else panel
    panel = long_panels(panel, n, on_short)
    return materialize(B.design_matrix(split_panel(panel, n)), "design")


def _store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, f"{checkpoint_root(spark)}/models")


def save_models(spark: SparkSession, models: DataFrame, name: str = "panel_models",
                run_id: str | None = None) -> DataFrame:
    """Write a model table, one folder per panel, and read it back."""
    path = _store(spark).write(name, models, run_id or new_run_id(), partition_by=["panel_id"])
    return spark.read.schema(models.schema).parquet(path)


def _train_folds(design: DataFrame, k: int) -> DataFrame:
    return E.walk_forward_folds(design.where(F.col("split") == "train").select("panel_id", "date"), k)


def _fit_report(design: DataFrame, models: DataFrame) -> DataFrame:
    train = design.where(F.col("split") == "train")
    scored = B.score(train, models).join(train.select("panel_id", "date", "target"), ["panel_id", "date"])
    fit_stats = scored.groupBy("panel_id").agg(*E.rmse_agg("target", "raw_prediction", "fit"))
    shape = (models.groupBy("panel_id").agg(F.countDistinct("tree").cast("int").alias("n_trees"))
             .join(train.groupBy("panel_id").agg(F.count("*").alias("n_train")), "panel_id"))
    widths = design.select("panel_id", F.size("names").cast("int").alias("n_features")).dropDuplicates(["panel_id"])
    return (shape.join(widths, "panel_id").join(fit_stats, "panel_id", "left")
            .select("panel_id", F.col("n_train").cast("bigint"), "n_features", "n_trees",
                    F.col("rmse_fit").alias("train_rmse")))


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per panel on its training rows with the deployed settings, saved, with its training fit."""
    design = prepared_design(spark, data_dir)
    models = save_models(spark, B.fit_final(design))
    return _fit_report(design, models)


def _raw_test_scores(design: DataFrame, models: DataFrame) -> DataFrame:
    test = design.where(F.col("split") == "test")
    return B.score(test, models).join(test.select("panel_id", "date", "target"), ["panel_id", "date"])


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row scored by its panel's saved model, before any fallback."""
    design = prepared_design(spark, data_dir)
    models = save_models(spark, B.fit_final(design))
    return _raw_test_scores(design, models).select("panel_id", "date", "target", "raw_prediction")


def score_and_correct(design: DataFrame, models: DataFrame) -> DataFrame:
    """Test rows with the model's score, the training range, the outside flag and the corrected prediction."""
    raw = B.score(design.where(F.col("split") == "test"), models)
    rows = design.join(raw, ["panel_id", "date"], "left")
    return corrected_test_rows(rows, raw="raw_prediction")


def model_results(spark: SparkSession, data_dir: str, on_short: str = "skip",
                  panel: DataFrame | None = None, n: int = HOLDOUT, k: int = FOLDS,
                  settings: DataFrame | None = None) -> DataFrame:
    """Validate on walk-forward folds, train, score, fall back outside the training range, and write it all.

    The last ``n`` rows of each panel are the test rows. Tables written beside
    each other in the curated folder: ``fold_scores`` (errors on ``k`` folds of the
    training rows, before the final fit), ``model_results`` (``date`` first, one
    folder per panel), ``test_rmse`` (before and after the fallback) and
    ``error_report`` (one row for each panel of ``n`` rows or fewer, which gives no
    results; with ``on_short="raise"`` it stops the job instead). ``settings``
    holds parameter columns by ``panel_id``, such as a table stored by
    :func:`seriesmill.jobs.studies.promote_tuned_settings`; panels without a row
    there use the deployed settings. Returns the results read back.
    """
    panel = model_dataset(spark, data_dir) if panel is None else panel
    design = prepared_design(spark, data_dir, n, on_short, panel)
    run_id = new_run_id()
    store = SnapshotStore(spark, f"{checkpoint_root(spark)}/curated")
    store.write("error_report", short_panel_errors(panel, n), run_id)
    if settings is not None:
        settings = design.select("panel_id").distinct().join(settings, "panel_id", "left")
    store.write("fold_scores", _deployed_fold_scores(design, k, emit_rows=False, base=settings)
                .drop("candidate_id", "baseline_rmse"), run_id)
    models = save_models(spark, B.fit_final(design, settings), run_id=run_id)
    corrected = score_and_correct(design, models)
    results = corrected.select("date", "panel_id", "features", "target", "target_ema", "prediction",
                               E.residual(F.col("target"), F.col("prediction")).alias("error"))
    path = store.write("model_results", results, run_id, partition_by=["panel_id"], sort_within=["panel_id", "date"])
    store.write("test_rmse", test_errors(corrected, raw="raw_prediction"), run_id)
    return (spark.read.schema(results.schema).parquet(path)
            .select("panel_id", "date", "features", "target", "target_ema", "prediction", "error"))


def stage_candidates(spark: SparkSession, data_dir: str, stage: int) -> list[dict]:
    """The candidate settings of one search stage; a small configuration table."""
    grid = Tables(spark, data_dir).param_grid.where(F.col("stage") == stage).orderBy("candidate_id")
    return [r.asDict() for r in grid.collect()]


def search_stage(design: DataFrame, candidates: list[dict], k: int = FOLDS,
                 base: DataFrame | None = None) -> DataFrame:
    """Mean validation RMSE of each candidate per panel over walk-forward folds, with the winner marked."""
    scores = B.fold_search(design, candidates, k, base=base)
    return B.best_by_mean(scores)


def _winner_settings(ranked: DataFrame, grid: DataFrame) -> DataFrame:
    return ranked.where("is_best").join(grid, "candidate_id").drop("stage")


def grid_search(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """First-stage candidates scored on walk-forward folds per panel; the winner is refitted and saved."""
    design = prepared_design(spark, data_dir)
    ranked = materialize(search_stage(design, stage_candidates(spark, data_dir, 1), k), "ranked")
    grid = Tables(spark, data_dir).param_grid
    save_models(spark, B.fit_final(design, _winner_settings(ranked, grid)), name="grid_search_models")
    return ranked.select("panel_id", F.col("candidate_id").cast("bigint"), "folds", "mean_rmse", "is_best")


def best_candidate(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Per panel, the first-stage candidate with the least mean validation RMSE and its settings."""
    ranked = grid_search(spark, data_dir, k)
    grid = Tables(spark, data_dir).param_grid
    return (ranked.where("is_best").join(grid, "candidate_id")
            .select("panel_id", "candidate_id", "mean_rmse", F.col("max_depth").cast("int"),
                    "learning_rate", F.col("n_estimators").cast("int")))


def tune(design: DataFrame, grid: DataFrame, k: int = FOLDS) -> tuple[DataFrame, DataFrame]:
    """Two search rounds per panel over ``grid`` (a table shaped like ``param_grid``).

    Round one scores the stage-1 candidates; round two scores the stage-2
    candidates with depth, rate and tree count taken from each panel's
    round-one winner. Returns the winners table and both winners' settings.
    """
    spark = design.sparkSession
    cands = {stage: [r.asDict() for r in grid.where(F.col("stage") == stage).orderBy("candidate_id").collect()]
             for stage in (1, 2)}
    first = materialize(search_stage(design, cands[1], k), "stage1")
    base = _winner_settings(first, grid).select("panel_id", "max_depth", "learning_rate", "n_estimators")
    second = materialize(search_stage(design, cands[2], k, base=base), "stage2")
    stage2 = (_winner_settings(second, grid).drop("max_depth", "learning_rate", "n_estimators")
              .join(base, "panel_id"))
    w1 = first.where("is_best").select("panel_id", F.col("candidate_id").alias("stage1_candidate_id"),
                                        F.col("mean_rmse").alias("stage1_rmse"))
    w2 = second.where("is_best").select("panel_id", F.col("candidate_id").alias("stage2_candidate_id"),
                                         F.col("mean_rmse").alias("stage2_rmse"))
    winners = w1.join(w2, "panel_id").select("panel_id", F.col("stage1_candidate_id").cast("bigint"), "stage1_rmse",
                                             F.col("stage2_candidate_id").cast("bigint"), "stage2_rmse")
    return winners, stage2.select("panel_id", *B.PARAM_COLUMNS)


def two_stage(design: DataFrame, grid: DataFrame, k: int = FOLDS) -> tuple[DataFrame, DataFrame]:
    """The winners of :func:`tune` and the final models, refitted with their settings and saved."""
    winners, settings = tune(design, grid, k)
    return winners, save_models(design.sparkSession, B.fit_final(design, settings), name="two_stage_models")


def two_stage_search(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Depth, rate and tree count first; then sampling and regularisation on top of the first winner.

    The final model per panel is refitted with both winners' settings and saved.
    """
    design = prepared_design(spark, data_dir)
    winners, _ = two_stage(design, Tables(spark, data_dir).param_grid, k)
    return winners


def _deployed_fold_scores(design: DataFrame, k: int, emit_rows: bool, base: DataFrame | None = None) -> DataFrame:
    return B.fold_search(design, [{"candidate_id": DEPLOYED_ID}], k, base=base, emit_rows=emit_rows)


def walk_forward_report(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Per panel and fold: date bounds, row counts, and training and validation RMSE of the deployed settings."""
    design = prepared_design(spark, data_dir)
    folds = _train_folds(design, k)
    bounds = folds.groupBy("panel_id", "fold").agg(
        F.min(F.when(F.col("role") == "train", F.col("date"))).alias("train_start"),
        F.max(F.when(F.col("role") == "train", F.col("date"))).alias("train_end"),
        F.min(F.when(F.col("role") == "valid", F.col("date"))).alias("valid_start"),
        F.max(F.when(F.col("role") == "valid", F.col("date"))).alias("valid_end"),
        F.count(F.when(F.col("role") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("role") == "valid", 1)).alias("n_valid"))
    scores = _deployed_fold_scores(design, k, emit_rows=False).select("panel_id", "fold", "train_rmse", "valid_rmse")
    return (bounds.join(scores, ["panel_id", "fold"], "left")
            .select("panel_id", F.col("fold").cast("int"), "train_start", "train_end", "valid_start", "valid_end",
                    F.col("n_train").cast("bigint"), F.col("n_valid").cast("bigint"), "train_rmse", "valid_rmse"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's features ranked by how many splits of its saved model use them."""
    design = prepared_design(spark, data_dir)
    models = save_models(spark, B.fit_final(design))
    return B.feature_importance(models, design).select("panel_id", "feature", "splits", "gain", "rank")


def actual_vs_predicted(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Actual and predicted targets by date for every validation fold, the raw and the corrected test scores."""
    design = prepared_design(spark, data_dir)
    models = save_models(spark, B.fit_final(design))
    folds = (_deployed_fold_scores(design, k, emit_rows=True)
             .select("panel_id", F.lit("fold").alias("stage"), F.col("fold").cast("int"), "date", "actual",
                     "prediction"))
    corrected = score_and_correct(design, models)
    raw = corrected.select("panel_id", F.lit("test_raw").alias("stage"), F.lit(None).cast("int").alias("fold"),
                           "date", F.col("target").alias("actual"), F.col("raw_prediction").alias("prediction"))
    fixed = corrected.select("panel_id", F.lit("test_corrected").alias("stage"), F.lit(None).cast("int").alias("fold"),
                             "date", F.col("target").alias("actual"), "prediction")
    return folds.unionByName(raw).unionByName(fixed)


__all__ = ["gbt_fit", "gbt_predict", "model_results", "grid_search", "best_candidate", "two_stage_search",
           "walk_forward_report", "feature_importance", "actual_vs_predicted", "ShortPanelError", "PARAM_GRID"]
