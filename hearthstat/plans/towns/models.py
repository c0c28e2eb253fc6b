"""Town birth-rate models: five regressors that predict the rate and five classifiers that predict whether it rose.

Models are tuned by five-fold cross-validation on the training years, then refitted on the full training set. A job
searches the full parameter grid unless ``points`` is given. With an output directory, the score of each completed fit
is persisted there, so that a restart, or another job with the same model, does not repeat the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.numbers import flag_above, sigmoid
from hearthstat.functions.syntax import literal, alias_expressions
from hearthstat.learning.boosting import (
    NO_SUBSAMPLING,
    BoostingSearchConfig,
    BoostingSearchResult,
    tune_boosting,
)
from hearthstat.learning.ensemble import TreeModel
from hearthstat.learning.forest import tune_forest
from hearthstat.learning.kernel import KernelModel, fit_kernel_adaptively, tune_kernel
from hearthstat.learning.linear import LinearModel, fit_logistic
from hearthstat.learning.trees import extract_tree_rules, tune_tree
from hearthstat.learning.tuning import (
    ParamMap,
    GridSearchResult,
    TrainingSet,
    build_param_grid,
)
from hearthstat.operators.columns import derive_columns
from hearthstat.operators.evaluation import rmse
from hearthstat.plans.towns.features import TOWN_FEATURES, get_town_features
from hearthstat.plans.towns.training import ROW_KEY, TownData
from hearthstat.runtime import create_small_df
from hearthstat.sources.store import TableStore
from hearthstat.workspace import Workspace

_DEPTHS = (3, 5, 7, 10)
_LEAF_SIZES = (1, 3, 5, 10)
_SHARES = (0.7, 0.9)
_POWERS_OF_FOUR = [2.0**power for power in range(-10, 11, 2)]

MAX_ROUNDS = 1000
EARLY_STOPPING_ROUNDS = 20
# Enough bins to separate every distinct value of a county feature in the three training years.
BOOSTING_BINS = 64

PARAM_GRIDS = {
    "tree": build_param_grid(max_depth=_DEPTHS, min_leaf=_LEAF_SIZES),
    "forest": build_param_grid(
        max_depth=_DEPTHS, min_leaf=_LEAF_SIZES, trees=(100, 200, 300, 500)
    ),
    "kernel": build_param_grid(cost=_POWERS_OF_FOUR, gamma=_POWERS_OF_FOUR),
    "boosted": build_param_grid(
        learning_rate=(0.01, 0.1),
        max_depth=_DEPTHS,
        column_share=_SHARES,
        row_share=_SHARES,
    ),
}

_HYPERPARAM_COLUMNS = {
    "tree": ("max_depth int", "min_leaf int"),
    "forest": ("max_depth int", "min_leaf int", "trees int"),
    "kernel": ("cost double", "gamma double"),
    "boosted": (
        "learning_rate double",
        "max_depth int",
        "column_share double",
        "row_share double",
        "rounds int",
    ),
}


@dataclass(frozen=True)
class TownModel:
    """A fitted model, a function that adds ``score`` to the split panel, and the selected hyperparameters.

    A classifier predicts a rise when its score is above the decision threshold ``cutoff``.
    """

    model: LinearModel | TreeModel | KernelModel
    score: Callable[[DataFrame], DataFrame]
    settings: ParamMap = field(default_factory=dict)
    cutoff: float = 0.5


def fit_linear(data: TownData, width: int | None = None) -> TownModel:
    """Fit a least-squares regression on the unscaled features, optionally using only the first ``width``."""
    feature_names = data.names[:width]
    model = LinearModel(
        feature_names, *data.moments.least_squares(feature_names, "birth_rate")
    )
    return TownModel(model, model.score)


def fit_and_save_logistic(data: TownData, store: TableStore) -> TownModel:
    """Fit a logistic regression on the class-balanced training set, save it, and return the reloaded model."""
    fitted_model = fit_logistic(data.rise_training.rows, TOWN_FEATURES, "label")
    model = LinearModel.from_table(
        store.replace("models/town_logistic", fitted_model.to_table(data.spark)),
        TOWN_FEATURES,
    )
    return TownModel(
        model, lambda df: derive_columns(model.score(df), score=sigmoid("score"))
    )


@dataclass(frozen=True)
class TuningConfig:
    """The parameter combinations to search (the full grid if empty) and the maximum number of boosting rounds."""

    points: Sequence[ParamMap] = ()
    max_rounds: int = MAX_ROUNDS


def get_training_set(data: TownData, kind: str, classify: bool) -> TrainingSet:
    """Return the training set for a model type. Only kernel models need scaled features."""
    return (
        data.scaled_training(classify) if kind == "kernel" else data.training(classify)
    )


def run_grid_search(
    train_set: TrainingSet, kind: str, config: TuningConfig, seed: int
) -> GridSearchResult | BoostingSearchResult:
    """Run a cross-validated grid search for a ``tree``, ``forest``, ``kernel`` or ``boosted`` model."""
    param_grid = config.points or PARAM_GRIDS[kind]
    if kind == "boosted":
        return tune_boosting(
            train_set,
            BoostingSearchConfig(
                param_grid, config.max_rounds, EARLY_STOPPING_ROUNDS, BOOSTING_BINS
            ),
            seed,
        )
    return {"tree": tune_tree, "forest": tune_forest, "kernel": tune_kernel}[kind](
        train_set, param_grid, seed
    )


def fit_tuned(
    data: TownData, kind: str, config: TuningConfig, *, classify: bool
) -> TownModel:
    """Cross-validate a model type and refit it on the full training set with the best hyperparameters."""
    result = run_grid_search(
        get_training_set(data, kind, classify), kind, config, data.seed
    )
    if kind != "kernel":
        return TownModel(result.model, result.model.score, result.settings)

    def scale_and_score(df: DataFrame) -> DataFrame:
        return result.model.score(data.scaler.transform(df), "scaled").select(
            *df.columns, "score"
        )

    return TownModel(result.model, scale_and_score, result.settings, cutoff=0.0)


def town_linear_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each town's birth rate with least-squares linear regression."""
    data = TownData.load(spark, data_dir, output_dir)
    if not data.can_learn(classify=False):
        return _empty_predictions(data, classify=False)
    return _build_predictions(data, fit_linear(data), classify=False)


def regression_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the RMSE per split for the linear model and for a baseline that predicts the training mean."""
    data = TownData.load(spark, data_dir, output_dir)
    if not data.can_learn(classify=False):
        return create_small_df(
            spark,
            [],
            "split string, row_count bigint, rmse double, baseline_rmse double",
        )
    (mean_rate,) = data.moments.means(["birth_rate"]).tolist()
    prediction_exprs = {"rmse": "score", "baseline_rmse": f"{mean_rate!r}D"}
    return rmse(
        fit_linear(data).score(data.rows), "birth_rate", prediction_exprs, ["split"]
    )


def town_logistic_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether each town's birth rate rose with a regularised logistic regression, saved under ``models/``."""
    workspace = Workspace(spark, data_dir, output_dir)
    data = TownData(get_town_features(workspace))
    if not data.can_learn(classify=True):
        return _empty_predictions(data, classify=True)
    return _build_predictions(
        data, fit_and_save_logistic(data, workspace.store), classify=True
    )


def town_tree_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
) -> DataFrame:
    """Predict each town's birth rate with a tuned regression tree."""
    data = TownData.load(spark, data_dir, output_dir)
    return _tune_and_predict(data, "tree", TuningConfig(points), classify=False)


def town_forest_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
) -> DataFrame:
    """Predict each town's birth rate with a tuned random forest."""
    data = TownData.load(spark, data_dir, output_dir)
    return _tune_and_predict(data, "forest", TuningConfig(points), classify=False)


def town_kernel_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
) -> DataFrame:
    """Predict each town's birth rate with a tuned RBF-kernel SVM."""
    data = TownData.load(spark, data_dir, output_dir)
    return _tune_and_predict(data, "kernel", TuningConfig(points), classify=False)


def town_boosted_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Predict each town's birth rate with tuned gradient-boosted trees."""
    data = TownData.load(spark, data_dir, output_dir)
    return _tune_and_predict(
        data, "boosted", TuningConfig(points, max_rounds), classify=False
    )


def town_tree_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
) -> DataFrame:
    """Predict whether each town's birth rate rose with a tuned decision tree."""
    data = TownData.load(spark, data_dir, output_dir)
    return _tune_and_predict(data, "tree", TuningConfig(points), classify=True)


def town_forest_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
) -> DataFrame:
    """Predict whether each town's birth rate rose with a tuned random forest."""
    data = TownData.load(spark, data_dir, output_dir)
    return _tune_and_predict(data, "forest", TuningConfig(points), classify=True)


def town_kernel_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
) -> DataFrame:
    """Predict whether each town's birth rate rose with a tuned RBF-kernel SVM."""
    data = TownData.load(spark, data_dir, output_dir)
    return _tune_and_predict(data, "kernel", TuningConfig(points), classify=True)


def town_boosted_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Predict whether each town's birth rate rose with tuned gradient-boosted trees."""
    data = TownData.load(spark, data_dir, output_dir)
    return _tune_and_predict(
        data, "boosted", TuningConfig(points, max_rounds), classify=True
    )


def tree_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the full regression tree grid, report every score, and save the refitted best model."""
    workspace = Workspace(spark, data_dir, output_dir)
    data = TownData(get_town_features(workspace), journal_dir=workspace.journal_dir)
    schema = "ordinal int, max_depth int, min_leaf int, fold_scores array<double>, mean_score double, chosen boolean"
    if not data.can_cross_validate(classify=False):
        return create_small_df(spark, [], schema)
    result = tune_tree(data.rate_training, PARAM_GRIDS["tree"], data.seed)
    workspace.store.replace("models/town_tree", result.model.node_table)
    report_rows = [
        (
            index + 1,
            params["max_depth"],
            params["min_leaf"],
            fold_scores,
            mean_score,
            index == result.winner,
        )
        for index, (params, fold_scores, mean_score) in enumerate(
            zip(result.points, result.fold_scores, result.mean_scores)
        )
    ]
    return create_small_df(spark, report_rows, schema)


def kernel_wave_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
) -> DataFrame:
    """Report the approximation error of the two tuned kernel models by number of random Fourier frequencies.

    ``gap`` is the change in a model's outputs when that number (``waves``) is doubled, relative to their std dev.
    """
    data = TownData.load(spark, data_dir, output_dir)
    report_rows = []
    for task, classify in (("regression", False), ("classification", True)):
        if data.can_learn(classify):
            train_set = data.scaled_training(classify)
            best_params = run_grid_search(
                train_set, "kernel", TuningConfig(points), data.seed
            ).settings
            fits = fit_kernel_adaptively(train_set, best_params, data.seed)
            for model, approx_error in fits:
                num_frequencies = model.frequencies.shape[1]
                report_rows.append(
                    (
                        task,
                        best_params["cost"],
                        best_params["gamma"],
                        num_frequencies,
                        approx_error,
                        model is fits[-1][0],
                    )
                )
    return create_small_df(
        spark,
        report_rows,
        "model string, cost double, gamma double, waves int, gap double, chosen boolean",
    )


def town_tree_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    points: Sequence[ParamMap] = (),
) -> DataFrame:
    """Return the tuned regression tree's rules: each node's split condition, row count, mean rate and variance.

    Node n has children 2n, for values up to the ``threshold``, and 2n + 1. Leaves have no split condition.
    """
    data = TownData.load(spark, data_dir, output_dir)
    if not data.can_learn(classify=False):
        numeric_columns = "train_rows bigint, prediction double, squared_error double, max_depth int, min_leaf int"
        return create_small_df(
            spark,
            [],
            f"node_no int, feature string, threshold double, {numeric_columns}",
        )
    tuned_model = fit_tuned(data, "tree", TuningConfig(points), classify=False)
    rules_df = extract_tree_rules(tuned_model.model.ensemble, data.train, "birth_rate")
    return derive_columns(
        rules_df, **_hyperparam_literals(tuned_model, _HYPERPARAM_COLUMNS["tree"])
    )


def _hyperparam_literals(
    model: TownModel, hyperparam_columns: Sequence[str]
) -> dict[str, str]:
    params = NO_SUBSAMPLING | model.settings
    return {
        name: f"{sql_type}({literal(params[name])})"
        for name, sql_type in map(str.split, hyperparam_columns)
    }


def _tune_and_predict(
    data: TownData, kind: str, config: TuningConfig, classify: bool
) -> DataFrame:
    if not data.can_learn(classify):
        return _empty_predictions(data, classify, _HYPERPARAM_COLUMNS[kind])
    return _build_predictions(
        data,
        fit_tuned(data, kind, config, classify=classify),
        classify,
        _HYPERPARAM_COLUMNS[kind],
    )


def _build_predictions(
    data: TownData,
    model: TownModel,
    classify: bool,
    hyperparam_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the actual value, the prediction and the selected hyperparameters for every row."""
    if classify:
        output_exprs = {
            "actual": "rose",
            "score": "score",
            "predicted": flag_above("score", model.cutoff),
        }
    else:
        output_exprs = {"actual": "birth_rate", "prediction": "score"}
    hyperparam_exprs = _hyperparam_literals(model, hyperparam_columns)
    return model.score(data.rows).selectExpr(
        *ROW_KEY, "split", *alias_expressions(output_exprs | hyperparam_exprs)
    )


def _empty_predictions(
    data: TownData, classify: bool, hyperparam_columns: Sequence[str] = ()
) -> DataFrame:
    output_columns = (
        "actual int, score double, predicted int"
        if classify
        else "actual double, prediction double"
    )
    return create_small_df(
        data.spark,
        [],
        ", ".join(
            [
                "year int, town_id string, split string",
                output_columns,
                *hyperparam_columns,
            ]
        ),
    )
