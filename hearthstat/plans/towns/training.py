"""Training data for the town models: train/test split by year, scaling, class balancing and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from hearthstat.learning.batches import assemble_features
from hearthstat.learning.diagnostics import explode_features, build_train_test_histogram
from hearthstat.learning.moments import Moments, compute_moments
from hearthstat.learning.scaling import STAGES, Scaler, fit_scaler
from hearthstat.learning.tuning import NUM_FOLDS, TrainingSet, training_set
from hearthstat.operators import sampling
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.sampling import DEFAULT_SEED
from hearthstat.plans.towns.features import (
    FEATURE_TABLE,
    OPTIONAL_FEATURES,
    TOWN_FEATURES,
    build_town_features,
    get_town_features,
    town_features_extended,
)
from hearthstat.plans.towns.panel import ID_COLUMNS, STUDY_YEAR
from hearthstat.runtime import checkpoint, run_concurrently, create_small_df
from hearthstat.workspace import Workspace

FIRST_TRAIN_YEAR = 105
ROW_KEY = ("year", "town_id")


def split_panel(
    features: DataFrame,
    names: Sequence[str] = TOWN_FEATURES,
    first_year: int = FIRST_TRAIN_YEAR,
    test_year: int = STUDY_YEAR,
) -> DataFrame:
    """Assemble feature arrays for null-free rows from ``first_year`` to ``test_year``, which is the test split."""
    complete_df = features.filter(f"year BETWEEN {first_year} AND {test_year}").dropna()
    return assemble_features(complete_df, names).selectExpr(
        *ID_COLUMNS,
        f"IF(year = {test_year}, 'test', 'train') AS split",
        "birth_rate",
        "rose",
        "features",
    )


class TownData:
    """The train/test panel and its derived training sets and statistics, which are computed lazily and cached.

    Grid searches persist their completed scores in ``journal_dir``, if it is set.
    """

    def __init__(
        self,
        features: DataFrame,
        seed: int = DEFAULT_SEED,
        names: Sequence[str] = TOWN_FEATURES,
        journal_dir: str | None = None,
    ):
        self.seed = seed
        self.names = tuple(names)
        self.spark = features.sparkSession
        self.rows = checkpoint(split_panel(features, names))
        self.train = self.rows.filter("split = 'train'")
        self._prepare = partial(training_set, names=self.names, journal_dir=journal_dir)
        self._scaled: dict[bool, TrainingSet] = {}

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> TownData:
        """Load from the stored feature table if it exists, otherwise from the raw tables."""
        workspace = Workspace(spark, data_dir, output_dir)
        return cls(get_town_features(workspace), journal_dir=workspace.journal_dir)

    @classmethod
    def extended(
        cls, workspace: Workspace, optional_features: Sequence[str]
    ) -> TownData:
        """Load the core features followed by the given optional features, keeping only rows that have them all."""
        if unknown_features := sorted(set(optional_features) - set(OPTIONAL_FEATURES)):
            raise ValueError(f"not optional features: {', '.join(unknown_features)}")
        loaders = [
            partial(
                workspace.stored_once,
                FEATURE_TABLE,
                partial(build_town_features, workspace),
            ),
            partial(
                town_features_extended,
                workspace.spark,
                workspace.data_dir,
                workspace.output_dir,
            ),
        ]
        core_df, optional_df = run_concurrently(workspace.spark, loaders)
        features_df = core_df.join(
            optional_df.select(*ROW_KEY, *optional_features), list(ROW_KEY)
        )
        return cls(
            features_df,
            names=(*TOWN_FEATURES, *optional_features),
            journal_dir=workspace.journal_dir,
        )

    @cached_property
    def class_sizes(self) -> tuple[int, int]:
        """The number of training rows with ``rose`` equal to 0 and to 1."""
        return sampling.class_sizes(self.train, "rose")

    @cached_property
    def moments(self) -> Moments:
        """Moments of the features and the birth rate in the training rows."""
        return compute_moments(self.train, self.names, "birth_rate")

    @cached_property
    def scaler(self) -> Scaler:
        """The feature scaler fitted on the training rows."""
        return fit_scaler(self.train)

    @cached_property
    def oversampled(self) -> DataFrame:
        """The training rows with a ``copies`` column of oversampling counts that balance the classes."""
        return checkpoint(sampling.oversample(self.train, "rose", ROW_KEY, self.seed))

    @cached_property
    def rate_training(self) -> TrainingSet:
        """The regression training set, labelled with the birth rate."""
        ranked_df = sampling.add_random_rank(self.train, ["split"], ROW_KEY, self.seed)
        return self._prepare(
            ranked_df, label="birth_rate", classify=False, size=sum(self.class_sizes)
        )

    @cached_property
    def rise_training(self) -> TrainingSet:
        """The balanced classification training set, labelled with whether the birth rate rose."""
        balanced_df = sampling.repeat_rows(self.oversampled)
        return self._prepare(
            balanced_df, label="rose", classify=True, size=2 * max(self.class_sizes)
        )

    def can_learn(self, classify: bool) -> bool:
        """Return whether there are training rows. Classification requires rows of both classes."""
        return all(self.class_sizes) if classify else any(self.class_sizes)

    def can_cross_validate(self, classify: bool) -> bool:
        """Return whether every fold has both classes or, for regression, the two rows that R² requires."""
        return (
            min(self.class_sizes) >= NUM_FOLDS
            if classify
            else sum(self.class_sizes) >= 2 * NUM_FOLDS
        )

    def training(self, classify: bool) -> TrainingSet:
        """Return the classification or regression training set."""
        return self.rise_training if classify else self.rate_training

    def scaled_training(self, classify: bool) -> TrainingSet:
        """Return the classification or regression training set with scaled features."""
        if classify not in self._scaled:
            train_set = self.training(classify)
            stages_df = self.scaler.transform(
                train_set.rows.selectExpr("*", "'train' AS split")
            )
            scaled_df = checkpoint(
                stages_df.selectExpr("scaled AS features", "label", "weight", "fold")
            )
            self._scaled[classify] = replace(train_set, rows=scaled_df)
        return self._scaled[classify]


def split_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the town panel into train and test by year, drop rows with nulls, and separate targets from features."""
    return split_panel(get_town_features(Workspace(spark, data_dir, output_dir))).drop(
        "county", "town"
    )


def class_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows of each class per split, and compute the class weight that balances the training set."""
    return sampling.class_distribution(
        split_by_period(spark, data_dir, output_dir), "rose"
    )


def scale_town_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every feature value after standardising, clipping and rescaling with training set statistics."""
    exploded_df = explode_features(
        _scaled(TownData.load(spark, data_dir, output_dir)),
        TOWN_FEATURES,
        [*ROW_KEY, "split"],
        STAGES,
    )
    return exploded_df.select(*ROW_KEY, "feature", "split", *STAGES)


def scaled_matrix_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the minimum and maximum of each split's feature matrix after each scaling stage."""
    stages_df = _scaled(TownData.load(spark, data_dir, output_dir)).unpivot(
        "split", list(STAGES), "stage", "cells"
    )
    agg_exprs = {
        "min_value": "min(array_min(cells))",
        "max_value": "max(array_max(cells))",
        "cell_count": "sum(size(cells))",
    }
    return aggregate_by_keys(stages_df, ["split", "stage"], agg_exprs)


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the training set by oversampling the minority class, and return the number of copies of each row.

    The balanced training set is stored as ``town_balanced_train``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    oversampled_df = TownData(get_town_features(workspace), seed).oversampled
    balanced_df = sampling.repeat_rows(oversampled_df).select(
        *ROW_KEY, "copy", "rose", "features"
    )
    workspace.store.replace("town_balanced_train", balanced_df)
    return oversampled_df.select(*ROW_KEY, "rose", "class_rows", "copies")


def feature_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, bins: int = 10
) -> DataFrame:
    """Count training and test rows in equal-width bins of each town feature and of the birth rate."""
    panel_df = TownData.load(spark, data_dir, output_dir).rows
    with_target_df = panel_df.selectExpr(
        "split", "array_append(features, birth_rate) AS features"
    )
    return build_train_test_histogram(
        with_target_df, [*TOWN_FEATURES, "birth_rate"], bins
    )


def target_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each town feature's correlation with the birth rate in the training years."""
    moments = TownData.load(spark, data_dir, output_dir).moments
    correlations = [
        (name, moments.correlation(name, "birth_rate")) for name in TOWN_FEATURES
    ]
    return create_small_df(spark, correlations, "feature string, correlation double")


def _scaled(data: TownData) -> DataFrame:
    """Return all rows with their scaling stages, or no rows if there is no training data to fit the scaler on."""
    return data.scaler.transform(data.rows if len(data.scaler.mean) else data.train)
