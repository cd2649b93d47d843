"""Jobs that train, explain, tune and publish the classifiers."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskframe.execution import (
    checkpointed,
    run_concurrently,
    temporary_local_checkpoint,
    repartition_small_input,
    stage,
)
from riskframe.functions.decisions import prediction
from riskframe.functions.features import SECONDS_PER_DAY
from riskframe.operators.balance import TRAIN_SHARE
from riskframe.operators.classifiers import (
    boosted_trees,
    coefficient_table,
    decision_tree,
    importance_rows,
    logistic_regression,
    loss_curve,
    random_forest,
    with_probability,
)
from riskframe.operators.cleaning import MAX_NULL_SHARE
from riskframe.operators.curves import class_counts, curve_points, curve_table
from riskframe.operators.encoding import (
    TreeVectors,
    Vectors,
    get_max_concurrent_fits,
    linear_vectors,
    tree_vectors,
)
from riskframe.operators.frames import create_small_dataframe, union_named_tables
from riskframe.operators.identity import Payments
from riskframe.operators.metrics import (
    COUNTS,
    MODEL_NAMES,
    RATIOS,
    evaluate,
    evaluate_segments,
    sweep_thresholds,
)
from riskframe.operators.preparation import LabelledData, TrainingRules, fit_preparation
from riskframe.operators.scoring import Scorer, score_side_by_side
from riskframe.operators.skew import lookup_join
from riskframe.operators.tuning import ForestGrid, Trial, best_trial, cross_validate
from riskframe.plans.evaluation import MODEL
from riskframe.schema import AMOUNT, KEY, LABEL, PRODUCT, TIME, UNKNOWN
from riskframe.sources.folders import join_path, job_folder
from riskframe.sources.metrics_store import load_metrics, save_metrics
from riskframe.sources.model_store import (
    load_scorer,
    new_run_id,
    publish_scorer,
    save_scorer,
    version_folder,
)
from riskframe.sources.payments import read_labelled, read_payments
from riskframe.sources.tables import append_table, write_table

__all__ = [
    "score_logistic",
    "score_tree",
    "score_forest",
    "score_gbt",
    "logistic_coefficients",
    "forest_feature_importance",
    "boosting_loss_curve",
    "tune_random_forest",
    "publish_model_run",
    "train_end_to_end",
    "analyze_training_run",
    "backtest_by_period",
]

# Raw columns stored with each hold-out score for the per-segment reports.
_SEGMENT_SOURCES = (AMOUNT, PRODUCT, "device_type")
_PERIODS_AT_A_TIME = 3

_TRIALS = (
    "num_trees int, max_depth int, min_leaf_rows int, subsample_pct int, "
    "train_rows bigint, fold_pr_auc array<double>, mean_pr_auc double, is_best boolean"
)
_PERIOD_SIZES = "period_no int, train_rows bigint, train_fraud bigint, input_count int"


def _scored_holdout(estimator: Estimator, vectors: Vectors) -> DataFrame:
    return with_probability(estimator.fit(vectors.training), vectors.holdout)


def _fit_and_score_holdout(estimator: Estimator, vectors: Vectors) -> DataFrame:
    return _scored_holdout(estimator, vectors).select(
        KEY, LABEL, "probability", prediction().alias("prediction")
    )


def _fit_forest_scorer(data: LabelledData) -> Scorer:
    return Scorer(data.preparation, random_forest().fit(tree_vectors(data).training))


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted logistic regression and score the hold-out rows.

    This is the linear baseline, with an L2 penalty of 0.01 and at most 100 iterations.
    """
    vectors = linear_vectors(read_labelled(spark, data_dir))
    return _fit_and_score_holdout(logistic_regression(vectors.class_sizes), vectors)


def score_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted decision tree and score the hold-out rows.

    The tree has a maximum depth of 10. A row's probability is the weighted fraud rate of its leaf.
    """
    return _fit_and_score_holdout(
        decision_tree(), tree_vectors(read_labelled(spark, data_dir))
    )


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted random forest and score the hold-out rows.

    The model that is served: 100 trees of depth 10 at most, whose leaves' shares of fraud are averaged.
    """
    return _fit_and_score_holdout(
        random_forest(), tree_vectors(read_labelled(spark, data_dir))
    )


def score_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted gradient-boosted trees and score the hold-out rows.

    Uses 100 trees with a maximum depth of 5, a learning rate of 0.1 and no early stopping.
    """
    return _fit_and_score_holdout(
        boosted_trees(), tree_vectors(read_labelled(spark, data_dir))
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression and return its coefficients by feature name, to show what drives risk.

    Coefficients apply to scaled features, so their magnitudes are comparable. One-hot features are named
    ``column=category``, slot -1 is the intercept, and ``objective`` is the final regularised training
    loss.
    """
    vectors = linear_vectors(read_labelled(spark, data_dir))
    return coefficient_table(
        logistic_regression(vectors.class_sizes).fit(vectors.training), vectors
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and return its impurity-based feature importances by feature name.

    Importances sum to 1 unless no tree splits. Rank 1 is the most important feature; ties are broken by slot.
    """
    scorer = _fit_forest_scorer(read_labelled(spark, data_dir))
    schema = "slot_no int, input_name string, kind string, importance double, importance_rank int"
    return create_small_dataframe(
        spark, importance_rows(scorer.forest, scorer.preparation), schema
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted trees and return training and hold-out loss per iteration, to help choose the tree count.

    The loss is the mean log loss, weighted on training rows only.
    ``is_best`` marks the first iteration with the lowest hold-out loss.
    """
    vectors = tree_vectors(read_labelled(spark, data_dir))
    return loss_curve(boosted_trees().fit(vectors.training), vectors)


def _tune(
    data: LabelledData, vectors: TreeVectors, grid: ForestGrid, folder: str
) -> tuple[DataFrame, Scorer]:
    """Run the grid search, write the ``tuning`` table and refit the best model on all training rows."""
    trials = cross_validate(vectors, grid)
    best = best_trial(trials)

    def trial_to_row(trial: Trial) -> tuple:
        return (
            *trial.settings,
            data.class_sizes.total,
            trial.fold_areas,
            trial.mean_area,
            trial is best,
        )

    trials_df = create_small_dataframe(
        vectors.rows.sparkSession, map(trial_to_row, trials), _TRIALS
    )
    write_table(trials_df.coalesce(1), folder, "tuning")
    return trials_df, Scorer(
        data.preparation, random_forest(*best.settings).fit(vectors.training)
    )


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ForestGrid = ForestGrid(),
) -> DataFrame:
    """Tune the random forest's hyperparameters and save the refitted best model as the output folder's latest.

    By default, 16 combinations are evaluated with five-fold cross-validation on the training rows and ranked by
    PR AUC, which suits imbalanced classes. Returns one row per combination, also written to ``tuning``.
    """
    folder = job_folder(spark, output_dir, "tune_random_forest")
    data = read_labelled(spark, data_dir)
    trials_df, best_scorer = _tune(data, tree_vectors(data), grid, folder)
    save_scorer(spark, best_scorer, version_folder(folder))
    return trials_df


def publish_model_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the forest, publish it as a timestamped run and as the latest model, and score the hold-out rows with all three.

    Both saved copies are reloaded and applied to raw rows. Matching the fitted model's probabilities
    confirms that each copy is self-contained. Earlier runs are kept.
    """
    folder = job_folder(spark, output_dir, "publish_model_run")
    data = read_labelled(spark, data_dir)
    fitted_scorer = _fit_forest_scorer(data)
    run_id = new_run_id()
    publish_scorer(spark, fitted_scorer, folder, run_id)
    model_paths = (version_folder(folder), version_folder(folder, run_id))
    latest_scorer, run_scorer = run_concurrently(
        spark, [partial(load_scorer, spark, path) for path in model_paths]
    )
    scorers = {
        "fitted_probability": fitted_scorer,
        "latest_probability": latest_scorer,
        "run_probability": run_scorer,
    }
    holdout = replace(
        data.payments,
        transactions=data.payments.transactions.filter(f"not {data.rules.is_training}"),
    )
    return score_side_by_side(holdout, scorers).select(
        KEY, lit(run_id).alias("run_id"), *scorers
    )


def load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    folder: str,
    one_line_records: bool = False,
) -> Scorer:
    """Load the latest model from ``model_dir``. If that is None, fit the forest and save it to ``folder`` first."""
    if model_dir is None:
        data = read_labelled(spark, data_dir, one_line_records=one_line_records)
        save_scorer(spark, _fit_forest_scorer(data), version_folder(folder))
    return load_scorer(spark, version_folder(model_dir or folder))


def _build_candidates(
    data: LabelledData,
) -> tuple[list[tuple[Estimator, Vectors]], TreeVectors]:
    """Return the four (estimator, feature vectors) pairs and the vectors shared by the tree models."""
    data_with_segments = replace(data, carried=_SEGMENT_SOURCES)
    steps = [
        partial(linear_vectors, data_with_segments),
        partial(tree_vectors, data_with_segments),
    ]
    linear_features, tree_features = run_concurrently(
        data.category_counts.sparkSession, steps
    )
    if tree_features.holdout.isEmpty():
        raise ValueError("There are no hold-out rows to evaluate the models on")
    tree_candidates = [
        (estimator, tree_features)
        for estimator in (decision_tree(), random_forest(), boosted_trees())
    ]
    return [
        (logistic_regression(data.class_sizes), linear_features),
        *tree_candidates,
    ], tree_features


def _store_holdout_scores(
    candidates: list[tuple[Estimator, Vectors]], run_id: str, folder: str
) -> DataFrame:
    """Fit the classifiers, append their scores to ``holdout_scores`` and read back this run's rows."""

    def fit_and_score(estimator: Estimator, vectors: Vectors) -> DataFrame:
        return checkpointed(_scored_holdout(estimator, vectors))

    spark = candidates[0][1].rows.sparkSession
    training_size = candidates[0][1].class_sizes.total
    fit_steps = [partial(fit_and_score, *candidate) for candidate in candidates]
    score_dfs = run_concurrently(
        spark, fit_steps, get_max_concurrent_fits(spark, training_size, len(fit_steps))
    )
    run_df = union_named_tables(
        dict(zip(MODEL_NAMES, score_dfs)), "model_name"
    ).withColumn("run_id", lit(run_id))
    stored_df = append_table(
        run_df.select(KEY, *MODEL, *_SEGMENT_SOURCES, LABEL, "probability"),
        folder,
        "holdout_scores",
    )
    return stored_df.filter(col("run_id") == run_id)


def train_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ForestGrid = ForestGrid(),
    max_null_share: float = MAX_NULL_SHARE,
    train_share: float = TRAIN_SHARE,
    one_line_records: bool = False,
) -> DataFrame:
    """Run the full training pipeline: preprocess, fit and evaluate four classifiers, then tune and publish the forest.

    The output folder becomes a model folder that the evaluation jobs can read. Alongside the models it holds
    ``metrics.json``, ``tuning`` and the ``holdout_scores`` of all runs. Returns the stored metrics; those for
    the random forest describe the untuned model.

    Each CSV file is parsed by a single task. If no value contains a newline, set ``one_line_records`` to allow splits.
    """
    folder = job_folder(spark, output_dir, "train_end_to_end")
    run_id = new_run_id()
    data = read_labelled(
        spark, data_dir, TrainingRules.of(max_null_share, train_share), one_line_records
    )
    candidates, tree_features = _build_candidates(data)

    def compare_classifiers() -> None:
        save_metrics(
            evaluate(_store_holdout_scores(candidates, run_id, folder), MODEL), folder
        )

    steps = [compare_classifiers, partial(_tune, data, tree_features, grid, folder)]
    num_fits = len(candidates) + grid.parallelism
    can_run_concurrently = (
        get_max_concurrent_fits(spark, data.class_sizes.total, num_fits) == num_fits
    )
    _, (_, best_scorer) = run_concurrently(
        spark, steps, len(steps) if can_run_concurrently else 1
    )
    publish_scorer(spark, best_scorer, folder, run_id)
    tp, fp, tn, fn = map(col, COUNTS)
    return load_metrics(spark, folder).select(
        "model_name",
        lit(data.class_sizes.total).cast("bigint").alias("train_rows"),
        (tp + fp + tn + fn).alias("holdout_rows"),
        (tp + fn).alias("holdout_fraud"),
        *RATIOS,
        *COUNTS,
    )


def analyze_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_null_share: float = MAX_NULL_SHARE,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Fit the four classifiers, store their hold-out scores and write the evaluation reports.

    Scores are appended to ``holdout_scores``, preserving earlier runs. ``metrics.json``, ``score_curves``,
    ``threshold_sweep`` and ``segment_metrics`` are written to ``reports/<run id>``. Returns each score with the
    ``tp`` and ``fp`` counts when its probability is used as an inclusive threshold, its model's ``pr_auc`` and
    ``best_threshold_pct``, and the model's recall for the payment's product.
    """
    folder = job_folder(spark, output_dir, "analyze_training_run")
    run_id = new_run_id()
    candidates, _ = _build_candidates(
        read_labelled(spark, data_dir, TrainingRules.of(max_null_share, train_share))
    )
    scores_df = _store_holdout_scores(candidates, run_id, folder)
    report_dir = join_path(folder, "reports", run_id)
    reports = {
        "score_curves": curve_table(curve_points(scores_df, MODEL), MODEL),
        "threshold_sweep": sweep_thresholds(scores_df, MODEL),
        "segment_metrics": evaluate_segments(scores_df, MODEL),
    }
    write_steps = [
        partial(write_table, report_df, report_dir, name)
        for name, report_df in reports.items()
    ]
    write_steps.append(partial(save_metrics, evaluate(scores_df, MODEL), report_dir))
    curves_df, sweep_df, segments_df, _ = run_concurrently(spark, write_steps)

    curve_points_df = curves_df.selectExpr(
        "model_name", "threshold as probability", "tp", "fp"
    )
    best_thresholds_df = sweep_df.filter("is_best").selectExpr(
        "model_name", "threshold_pct as best_threshold_pct"
    )
    model_metrics_df = (
        load_metrics(spark, report_dir)
        .select("model_name", "pr_auc")
        .join(best_thresholds_df, "model_name")
    )
    products_df = segments_df.filter(col("segment_kind") == PRODUCT).join(
        model_metrics_df, "model_name"
    )
    product_metrics_df = products_df.selectExpr(
        *model_metrics_df.columns, "segment", "fraud_recall as product_recall"
    )
    base_df = scores_df.select(*MODEL, KEY, LABEL, *_SEGMENT_SOURCES, "probability")
    with_counts_df = stage(
        lookup_join(base_df, curve_points_df, ["model_name", "probability"])
    )
    with_segment_df = with_counts_df.withColumn(
        "segment", coalesce(PRODUCT, lit(UNKNOWN))
    )
    return lookup_join(
        with_segment_df, product_metrics_df, ["model_name", "segment"]
    ).drop("segment")


def backtest_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period_days: int = 30,
) -> DataFrame:
    """Run an expanding-window backtest: evaluate each period with a forest trained on all earlier payments.

    This avoids the optimistic bias of a random hold-out. No data from the test period or later leaks into its
    model, including null rates. Periods default to 30 days. Negative times fall in period 0, and rows with a null
    time are excluded. Returns one row per non-empty period whose training window contains both classes; the
    underlying scores are written to ``backtest_scores``.
    """
    folder = job_folder(spark, output_dir, "backtest_by_period")
    joined_df = read_payments(spark, data_dir, "train").joined(
        lambda df: repartition_small_input(df.filter(f"{TIME} is not null"))
    )
    payments_df = stage(
        joined_df.selectExpr(
            "*",
            f"int(greatest({TIME}, 0) div {period_days * SECONDS_PER_DAY}) as period_no",
        )
    )
    periods = sorted(class_counts(payments_df, ["period_no"]).collect())
    test_periods = [
        period.period_no
        for i, period in enumerate(periods)
        if any(prior.fraud for prior in periods[:i])
        and any(prior.legit for prior in periods[:i])
    ]

    def backtest_period(period_no: int) -> tuple[tuple, DataFrame]:
        rules = TrainingRules(
            f"period_no < {period_no}", "period_no", null_shares_of_training=True
        )
        data = fit_preparation(
            Payments(payments_df.filter(col("period_no") <= period_no)), rules
        )
        sizes = (
            period_no,
            data.class_sizes.total,
            data.class_sizes.fraud,
            len(data.preparation.inputs),
        )
        with ExitStack() as stack:
            vectors = tree_vectors(
                data, lambda df: stack.enter_context(temporary_local_checkpoint(df))
            )
            scored_df = _scored_holdout(random_forest(), vectors)
            return sizes, checkpointed(
                scored_df.select(lit(period_no), KEY, LABEL, "probability")
            )

    parallelism = get_max_concurrent_fits(
        spark,
        sum(period.fraud + period.legit for period in periods),
        _PERIODS_AT_A_TIME,
    )
    results = run_concurrently(
        spark,
        [partial(backtest_period, period_no) for period_no in reversed(test_periods)],
        parallelism,
    )
    empty_df = create_small_dataframe(
        spark, [], f"period_no int, {KEY} bigint, {LABEL} int, probability double"
    )
    scores_df = write_table(
        reduce(DataFrame.union, (df for _, df in results), empty_df),
        folder,
        "backtest_scores",
    )
    sizes_df = create_small_dataframe(
        spark, (sizes for sizes, _ in results), _PERIOD_SIZES
    )
    return sizes_df.join(evaluate(scores_df, ["period_no"]), "period_no").selectExpr(
        *(
            "period_no",
            "train_rows",
            "train_fraud",
            "tp + fp + fn + tn as holdout_rows",
            "tp + fn as holdout_fraud",
        ),
        *(
            "input_count",
            "tp",
            "fp",
            "fn",
            "tn",
            "fraud_precision",
            "fraud_recall",
            "roc_auc",
            "pr_auc",
        ),
    )
