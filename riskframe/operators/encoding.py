"""Encode labelled rows as MLlib feature vectors for tree-based and linear models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when, xxhash64

from riskframe.execution import checkpointed
from riskframe.functions.columns import literal
from riskframe.functions.features import FEATURES
from riskframe.operators.balance import (
    SPLIT,
    TRAIN,
    WEIGHT,
    ClassSizes,
    holdout_rows,
    training_rows,
)
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.preparation import CATEGORICAL, LabelledData
from riskframe.operators.vocabulary import Vocabulary, build_vocabulary
from riskframe.schema import KEY, LABEL

ROW_COLUMNS = (KEY, SPLIT, LABEL, WEIGHT)

# Each partition shuffles a histogram for every tree node, so small training sets should use few partitions.
_FEW_PARTITIONS = 8
_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 200_000
_RUNS_PER_PARTITION = 16


def _nominal_metadata(num_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


@dataclass(frozen=True)
class Vectors:
    """Materialised training and hold-out rows with a ``features`` vector, ready for a classifier."""

    rows: DataFrame
    class_sizes: ClassSizes

    @property
    def training(self) -> DataFrame:
        """The training set. The label metadata declares two classes, even if only one is present."""
        if not self.class_sizes.total:
            raise ValueError("There are no training rows to fit a model on")
        return training_rows(self.rows).withMetadata(LABEL, _nominal_metadata(2))

    @property
    def holdout(self) -> DataFrame:
        """The hold-out set used for evaluation."""
        return holdout_rows(self.rows)


@dataclass(frozen=True)
class TreeVectors(Vectors):
    """Unscaled vectors with category indexes. ``fewest_rows`` is the minimum row count MLlib needs to fit a tree."""

    fewest_rows: int


def get_max_concurrent_fits(spark: SparkSession, training_size: int, most: int) -> int:
    """Return how many fits, capped at ``most``, can run concurrently with at most one full partition per core.

    Each fit caches its own copy of the data and scans it up to hundreds of times. Running small fits
    concurrently uses idle cores, but large fits would only evict each other's cached data.
    """
    row_capacity = spark.sparkContext.defaultParallelism * _MAX_PARTITION_ROWS
    return max(1, min(most, row_capacity // max(training_size, 1)))


def build_tree_feature_arrays(data: LabelledData, even_tasks: bool = True) -> DataFrame:
    """Build each row's ``features`` array for tree models. ``even_tasks`` is unnecessary when only writing the rows."""
    return data.preparation.with_tree_inputs(data.aligned(even_tasks)).select(
        *ROW_COLUMNS, *data.carried, "features"
    )


def tree_vectors(
    data: LabelledData, store: Callable[[DataFrame], DataFrame] = checkpointed
) -> TreeVectors:
    """Build feature vectors for tree models, with category indexes marked as nominal.

    ``store`` materialises the vectors for training and must preserve their partitioning and order.

    Each fit validates every stored value three times, so training vectors are sparse when that is smaller.
    Hold-out vectors stay dense, since trees look up individual features by index.
    """
    inputs = data.preparation.inputs
    training_size = data.class_sizes.total
    # MLlib rejects more categories than rows; in a training set that small, the last bucket is empty anyway.
    nominal_attrs = [
        {
            "idx": index,
            "num_vals": min(len(data.preparation.categories[name]) + 1, training_size),
        }
        for index, name, kind in inputs
        if kind == CATEGORICAL
    ]
    metadata = {
        "ml_attr": {
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
            "num_attrs": len(inputs),
        }
    }

    def to_vectors(df: DataFrame) -> DataFrame:
        dense = df.select(
            "*", array_to_vector(col("features")).alias("dense", metadata=metadata)
        )
        assembled = VectorAssembler(inputCols=["dense"], outputCol="compact").transform(
            dense
        )
        vector = when(col(SPLIT) == TRAIN, col("compact")).otherwise(col("dense"))
        return assembled.select(
            *df.drop("features").columns, vector.alias("features", metadata=metadata)
        )

    vectors = store(
        repartition_by_content(
            build_tree_feature_arrays(data),
            data.payments.most_rows_per_key,
            training_size,
            to_vectors,
        )
    )
    return TreeVectors(
        vectors,
        data.class_sizes,
        max((attr["num_vals"] for attr in nominal_attrs), default=1),
    )


def repartition_by_content(
    rows: DataFrame,
    max_rows_per_key: int,
    training_size: int,
    compress: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repartition rows evenly and sort them deterministically by a hash of their key and ``features``.

    MLlib's sampling depends on partitioning and row order. With both fixed, a seed produces the same trees
    regardless of input order, cluster size or executor loss.

    If a key is heavily skewed, duplicate rows are run-length encoded for the shuffle and expanded afterwards.
    ``compress`` optionally shrinks the features before the shuffle and sort, without affecting the order.
    """
    min_partitions = min(_FEW_PARTITIONS, training_size // _MIN_PARTITION_ROWS)
    num_partitions = max(min_partitions, training_size // _MAX_PARTITION_ROWS + 1)
    max_run_length = training_size // (num_partitions * _RUNS_PER_PARTITION) + 1
    if max_rows_per_key > max_run_length:
        row_counts = rows.groupBy(*rows.columns).count()
        runs = row_counts.selectExpr(
            "*", f"explode(sequence(0L, count - 1, {max_run_length})) as start"
        )
        runs = runs.withColumn(
            "copies", expr(f"int(least(count - start, {max_run_length}))")
        )
    else:
        runs = rows.selectExpr("*", "0L as start", "1 as copies")
    hashed = runs.withColumn("digest", xxhash64(KEY, "features"))
    compressed = compress(hashed) if compress else hashed
    repartitioned = compressed.repartition(
        num_partitions, "digest", "start"
    ).sortWithinPartitions("digest")
    return repartitioned.withColumn(
        "copy", expr("explode_outer(array_repeat(0, copies))")
    ).select(*rows.columns)


@dataclass(frozen=True)
class LinearVectors(Vectors):
    """Scaled vectors of length ``size``, with a lookup table from ``slot_no`` to ``input_name``."""

    size: int
    slot_names: DataFrame


def linear_vectors(data: LabelledData) -> LinearVectors:
    """Assemble continuous features and one-hot training categories, scaled by their training standard deviations."""
    preparation = data.preparation
    continuous = [*preparation.numeric_inputs, *FEATURES]
    categorical = list(preparation.categories)
    vocabulary = Vocabulary.of(build_vocabulary(data.category_counts), categorical)

    # All sizes are declared in the metadata, so only the scaler needs to scan the data during fitting.
    indexed = vocabulary.with_indexes(data.aligned())
    dense = array_to_vector(preparation.continuous_inputs())
    indexes = col("indexes")
    sizes = vocabulary.sizes
    positions = {name: i for i, name in enumerate(categorical) if sizes[name]}
    inputs = indexed.select(
        *ROW_COLUMNS,
        *data.carried,
        dense.alias("dense", metadata={"ml_attr": {"num_attrs": len(continuous)}}),
        *(
            indexes[i].alias(
                f"{name}_index", metadata=_nominal_metadata(sizes[name] + 1)
            )
            for name, i in positions.items()
        ),
    )
    one_hot_columns = [f"{name}_indicators" for name in positions]
    num_features = len(continuous) + sum(sizes.values())
    encoder = OneHotEncoder(
        inputCols=[f"{name}_index" for name in positions],
        outputCols=one_hot_columns,
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=["dense", *one_hot_columns], outputCol="unscaled"
    )
    assembled = Pipeline(stages=[encoder, assembler]).fit(inputs).transform(inputs)
    unscaled = checkpointed(assembled.select(*ROW_COLUMNS, *data.carried, "unscaled"))
    if data.class_sizes.total:
        scaler = StandardScaler(
            inputCol="unscaled", outputCol="features", withMean=False
        ).fit(training_rows(unscaled))
    else:
        scaler = ElementwiseProduct(
            inputCol="unscaled", outputCol="features", scalingVec=[0.0] * num_features
        )
    scaled = scaler.transform(unscaled).drop("unscaled")
    return LinearVectors(
        scaled, data.class_sizes, num_features, _slot_names(continuous, vocabulary)
    )


def _slot_names(continuous: list[str], vocabulary: Vocabulary) -> DataFrame:
    offsets = dict(
        zip(
            vocabulary.sizes,
            accumulate(vocabulary.sizes.values(), initial=len(continuous)),
        )
    )
    one_hot_slots = vocabulary.table.select(
        literal(offsets, "map<string, int>")[col("column_name")] + col("category_no"),
        concat_ws("=", "column_name", "category"),
    )
    continuous_slots = create_small_dataframe(
        one_hot_slots.sparkSession,
        enumerate(continuous),
        "slot_no int, input_name string",
    )
    return continuous_slots.union(one_hot_slots)
