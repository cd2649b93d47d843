"""Fit preprocessing parameters on training data and transform rows into model inputs.

Rows from every source are first *aligned*: reduced to ``transaction_dt`` and the ``numbers`` and
``categories`` arrays, with missing values imputed. A single expression then builds the feature vector,
which prevents training-serving skew across batch scoring, uploads and requests.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    nanvl,
    struct,
    zeroifnull,
    zip_with,
)

from riskframe.execution import checkpointed, run_concurrently, repartition_small_input
from riskframe.functions.columns import NUMERIC_TYPES, array_of, double_sql, quoted
from riskframe.functions.features import FEATURES, build_features
from riskframe.operators.balance import (
    TRAIN_SHARE,
    ClassSizes,
    is_training_sql,
    with_class_weights,
    with_split,
)
from riskframe.operators.cleaning import (
    MAX_NULL_SHARE,
    add_features,
    collect_medians,
    fill_missing_values,
    find_sparse_columns,
    refit_large_integer_medians,
)
from riskframe.operators.identity import Payments
from riskframe.operators.profile import expression_counts
from riskframe.operators.vectors import filled_numbers, to_filled_string_array
from riskframe.operators.vocabulary import (
    category_counts,
    top_categories,
    with_category_indexes,
)
from riskframe.schema import CATEGORICAL_COLUMNS, KEY, LABEL, TIME

NUMERIC = "numeric"
ENGINEERED = "engineered"
CATEGORICAL = "categorical"


class ModelInput(NamedTuple):
    """One entry of a model's feature vector."""

    input_no: int
    feature: str
    kind: str


def aligned_features(
    numeric: Sequence[str], categorical: Sequence[str], with_time: bool = True
) -> dict[str, Column]:
    """Build the twelve engineered features for aligned rows whose arrays hold the given columns."""
    sources = {name: f"numbers[{index}]" for index, name in enumerate(numeric)}
    sources |= {name: f"categories[{index}]" for index, name in enumerate(categorical)}
    return build_features(sources | ({TIME: TIME} if with_time else {}))


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: medians of retained numeric columns, indexed categories and dropped columns."""

    medians: Mapping[str, float]
    categories: Mapping[str, Sequence[str]]
    dropped: Sequence[str]

    @property
    def numeric_inputs(self) -> list[str]:
        """The columns in ``numbers``. Time is excluded, as models use only the features derived from it."""
        return [name for name in self.medians if name != TIME]

    @property
    def inputs(self) -> list[ModelInput]:
        """The entries of the feature vector built by :meth:`with_tree_inputs`."""
        feature_groups = (
            (NUMERIC, self.numeric_inputs),
            (ENGINEERED, FEATURES),
            (CATEGORICAL, self.categories),
        )
        entries = [(name, kind) for kind, names in feature_groups for name in names]
        return [ModelInput(input_no, *entry) for input_no, entry in enumerate(entries)]

    def clean(self, df: DataFrame) -> DataFrame:
        """Drop sparse columns, impute missing values and add engineered features, returning a wide table."""
        return add_features(fill_missing_values(df.drop(*self.dropped), self.medians))

    def filled_numbers(self, names: Iterable[str], df: DataFrame) -> Column:
        """Pack the given columns into an array, imputing missing values and absent columns with the medians."""
        return filled_numbers(
            {name: self.medians.get(name, 0.0) for name in names}, dict(df.dtypes)
        )

    def align(
        self, payments: Payments, passthrough: Sequence[str], even_tasks: bool = True
    ) -> DataFrame:
        """Return the joined payments in aligned form, along with the ``passthrough`` columns."""
        return align_to_preparations(
            payments, {"aligned": self}, passthrough, even_tasks
        ).select(*passthrough, "aligned.*")

    def continuous_inputs(self) -> Column:
        """Concatenate an aligned row's ``numbers`` and engineered features, replacing null features with 0."""
        features = aligned_features(
            self.numeric_inputs, list(self.categories), TIME in self.medians
        )
        return concat(
            "numbers",
            array(*(zeroifnull(value).cast("double") for value in features.values())),
        )

    def with_tree_inputs(self, aligned: DataFrame) -> DataFrame:
        """Replace the aligned columns by ``features``: the continuous inputs, then an index per categorical column."""
        features = concat(
            self.continuous_inputs(), col("indexes").cast("array<double>")
        )
        indexed = with_category_indexes(aligned, list(self.categories.values()))
        return indexed.withColumn("features", features).drop(
            TIME, "numbers", "categories", "indexes"
        )


def align_to_preparations(
    payments: Payments,
    preparations: Mapping[str, Preparation],
    passthrough: Sequence[str],
    even_tasks: bool = True,
) -> DataFrame:
    """Align the joined payments to several preparations in one pass, producing a struct column named after each.

    Numeric transaction columns are packed first, so that the join copies one array instead of hundreds of fields.
    Preparations with the same columns share that array; where their medians differ, missing values stay NaN until
    after the join. ``even_tasks`` is passed to :meth:`Payments.joined`.
    """
    leading_columns = {
        name: tuple(
            takewhile(
                lambda column: column not in payments.identity_columns,
                preparation.numeric_inputs,
            )
        )
        for name, preparation in preparations.items()
    }
    array_names = {cols: name for name, cols in leading_columns.items()}

    def get_shared_medians(columns: tuple[str, ...]) -> dict[str, float]:
        first, *rest = (
            preparations[name].medians
            for name, cols in leading_columns.items()
            if cols == columns
        )
        return {
            name: (
                first[name]
                if all(other[name] == first[name] for other in rest)
                else math.nan
            )
            for name in columns
        }

    def pack_numeric_columns(transactions: DataFrame) -> DataFrame:
        droppable = (
            {*cols, *preparations[name].dropped}
            for name, cols in leading_columns.items()
        )
        columns_to_drop = set.intersection(*droppable) - set(passthrough)
        types = dict(transactions.dtypes)
        arrays = (
            filled_numbers(get_shared_medians(cols), types).alias(name)
            for cols, name in array_names.items()
        )
        remaining_columns = (
            quoted(name) for name in transactions.columns if name not in columns_to_drop
        )
        return repartition_small_input(transactions.select(*remaining_columns, *arrays))

    joined = payments.joined(pack_numeric_columns, even_tasks)

    def build_aligned_struct(name: str, preparation: Preparation) -> Column:
        packed = col(array_names[leading_columns[name]])
        shared = get_shared_medians(leading_columns[name])
        if any(
            math.isnan(fill) and not math.isnan(preparation.medians[column])
            for column, fill in shared.items()
        ):
            medians = array_of(
                (double_sql(preparation.medians[column]) for column in shared), "double"
            )
            packed = zip_with(
                packed, medians, lambda value, median: nanvl(value, median)
            )
        trailing = preparation.filled_numbers(
            preparation.numeric_inputs[len(leading_columns[name]) :], joined
        )
        return struct(
            preparation.filled_numbers([TIME], joined)[0].alias(TIME),
            concat(packed, trailing).alias("numbers"),
            to_filled_string_array(preparation.categories, joined.columns).alias(
                "categories"
            ),
        ).alias(name)

    return joined.select(
        *passthrough, *starmap(build_aligned_struct, preparations.items())
    )


@dataclass(frozen=True)
class TrainingRules:
    """The training split, as a SQL predicate on one transaction column, and the null threshold for dropping columns.

    Null shares are computed over all rows, unless ``null_shares_of_training`` excludes the hold-out set.
    """

    is_training: str = is_training_sql()
    split_column: str = KEY
    max_null_share: float = MAX_NULL_SHARE
    null_shares_of_training: bool = False

    @classmethod
    def of(
        cls, max_null_share: float = MAX_NULL_SHARE, train_share: float = TRAIN_SHARE
    ) -> TrainingRules:
        """Create the rules for a key-based split."""
        if not 0 <= max_null_share <= 1:
            raise ValueError("The null share must be between 0 and 1")
        return cls(is_training_sql(train_share), max_null_share=max_null_share)


@dataclass(frozen=True)
class LabelledData:
    """Labelled payments and the statistics fitted on their training split.

    ``category_counts`` covers all training categories of the retained columns, including rare ones. The ``carried``
    columns are passed through without imputation when rows are transformed into model inputs.
    """

    payments: Payments
    rules: TrainingRules
    preparation: Preparation
    class_sizes: ClassSizes
    category_counts: DataFrame
    carried: Sequence[str] = ()

    def weighted(self, rows: DataFrame) -> DataFrame:
        """Add the split and class weight to ``rows``, which must contain the label and the column to split on."""
        return with_class_weights(
            with_split(rows, self.rules.is_training), self.class_sizes
        )

    def aligned(self, even_tasks: bool = True) -> DataFrame:
        """Return all payments in aligned form, with their key, label, split, class weight and ``carried`` columns."""
        passthrough = dict.fromkeys(
            (KEY, LABEL, self.rules.split_column, *self.carried)
        )
        return self.weighted(
            self.preparation.align(self.payments, list(passthrough), even_tasks)
        )


def fit_preparation(
    payments: Payments,
    rules: TrainingRules = TrainingRules(),
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
) -> LabelledData:
    """Split labelled payments and fit medians, categories and class sizes on the training rows.

    Numeric and categorical values are counted concurrently, and only per-column results are collected.
    """

    def select_training_rows(*columns: str) -> DataFrame:
        return payments.select(rules.split_column, *columns).filter(rules.is_training)

    types = {
        name: dtype
        for name, dtype in payments.types.items()
        if name not in (KEY, LABEL, rules.split_column)
    }
    numeric = [name for name, dtype in types.items() if dtype in NUMERIC_TYPES]
    categorical = [name for name in categorical if types.get(name) == "string"]
    fit_numeric = partial(_fit_numeric_stats, payments, rules, list(types), numeric)
    fit_categorical = partial(
        _fit_categories, select_training_rows(*categorical), categorical
    )
    (medians, (null_shares, class_sizes)), (counts, categories) = run_concurrently(
        payments.transactions.sparkSession, [fit_numeric, fit_categorical]
    )
    dropped = find_sparse_columns(null_shares, rules.max_null_share)
    retained_medians = {
        name: median for name, median in medians.items() if name not in dropped
    }
    preparation = Preparation(
        medians=refit_large_integer_medians(
            retained_medians, types, select_training_rows
        ),
        categories={
            name: vocabulary
            for name, vocabulary in categories.items()
            if name not in dropped
        },
        dropped=dropped,
    )
    retained_counts = counts.filter(
        col("column_name").isin(list(preparation.categories))
    )
    return LabelledData(payments, rules, preparation, class_sizes, retained_counts)


def _fit_numeric_stats(
    payments: Payments,
    rules: TrainingRules,
    columns: Sequence[str],
    numeric: Sequence[str],
) -> list:
    """Compute the training medians, null shares and class sizes in one pass over the payments."""
    counts = checkpointed(
        payments.per_column(
            partial(_count_numeric_values, rules=rules), shared=[rules.split_column]
        )
    )
    training = counts.filter("training_count > 0").withColumn(
        "row_count", col("training_count")
    )
    compute_shares = partial(
        _null_shares_and_class_sizes,
        training if rules.null_shares_of_training else counts,
        columns,
    )
    return run_concurrently(
        counts.sparkSession,
        [partial(collect_medians, training, numeric), compute_shares],
    )


def _count_numeric_values(rows: DataFrame, rules: TrainingRules) -> DataFrame:
    """Count values, with ``training_count``, in all but the key and split columns. Non-numeric values map to 0."""
    expressions = {
        name: (
            f"double({quoted(name)})"
            if dtype in NUMERIC_TYPES
            else f"if({quoted(name)} is null, null, 0D)"
        )
        for name, dtype in rows.dtypes
        if name not in (KEY, rules.split_column)
    }
    training_count = count_if("is_training").alias("training_count")
    return expression_counts(
        rows,
        expressions,
        "double",
        {"is_training": rules.is_training},
        [training_count],
    )


def _null_shares_and_class_sizes(
    numbers: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, float], ClassSizes]:
    """Derive null shares and class sizes from value counts. The label is never null, so its counts cover every row."""
    sums = numbers.groupBy("column_name").agg(
        F.sum("row_count").alias("filled"),
        expr("sum(if(value != 1, training_count, 0)) as legit"),
        expr("sum(if(value = 1, training_count, 0)) as fraud"),
    )
    stats_by_column = {row.column_name: row for row in sums.collect()}
    if LABEL not in stats_by_column:
        return dict.fromkeys(columns, 0.0), ClassSizes(0, 0)
    label_stats = stats_by_column[LABEL]
    non_null_counts = {name: row.filled for name, row in stats_by_column.items()}
    null_shares = {
        name: (label_stats.filled - non_null_counts.get(name, 0)) / label_stats.filled
        for name in columns
    }
    return null_shares, ClassSizes(label_stats.legit, label_stats.fraud)


def _fit_categories(
    training: DataFrame, columns: list[str]
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return all category counts, and each column's categories within the tree bin limit, most frequent first."""
    counts = checkpointed(category_counts(training, columns))
    categories = {name: [] for name in columns}
    for row in sorted(
        top_categories(counts).collect(), key=lambda row: row.category_no
    ):
        categories[row.column_name].append(row.category)
    return counts, categories
