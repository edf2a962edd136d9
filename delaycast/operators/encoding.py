"""Feature encoding: dummy vectors, assembled feature lists and categorical slots.

The linear model reads the ten continuous columns followed by dummy vectors
of weekday, month and carrier.  The tree models read the thirteen non-label
columns as they are, with slots of few distinct values marked categorical.
All of it is MLlib feature transformers, fitted with one aggregation pass.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.operators.cleaning import CLEAN_COLUMNS, LABEL

CATEGORY_COLUMNS = ["DayOfWeek", "Month", "UniqueCarrierInt"]
DUMMY_COLUMNS = ["dummyDayOfWeek", "dummyMonth", "dummyUniqueCarrier"]


def tree_inputs(label: str = LABEL) -> list[str]:
    """Inputs of the tree models, in feature order: every clean column but the label."""
    return [c for c in CLEAN_COLUMNS if c != label]


def linear_inputs(label: str = LABEL) -> list[str]:
    """Inputs of the linear model, in feature order: continuous clean columns, then dummies, without the label."""
    dummies = [dummy for c, dummy in zip(CATEGORY_COLUMNS, DUMMY_COLUMNS) if c != label]
    return [c for c in tree_inputs(label) if c not in CATEGORY_COLUMNS] + dummies


# Largest number of distinct values for a tree slot to be a category.
MAX_CATEGORIES = 15


def with_carrier_categories(df: DataFrame, carriers: int, col: str = "UniqueCarrierInt") -> DataFrame:
    """Declare the carrier index a category with ``carriers`` values.

    The number comes from the carrier index (counted before the joins), so the
    dummy width does not shrink when the largest index loses its flights.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(carriers), "name": col}}
    return df.withColumn(col, F.col(col).alias(col, metadata=meta))


def fit_one_hot(df: DataFrame, carriers: int) -> OneHotEncoderModel:
    """Fit dummy encoders: weekday and month widths are their largest values, carrier C - 1.

    Slot ``s`` is set when the value equals ``s``; the largest value (weekday
    7, December, the last carrier) is encoded as all zeros.
    """
    encoder = OneHotEncoder(inputCols=CATEGORY_COLUMNS, outputCols=DUMMY_COLUMNS, dropLast=True)
    whole = {c: F.when((F.col(c) >= 0) & (F.col(c) == F.floor(c)), F.col(c)).otherwise(F.lit(0.0)) for c in CATEGORY_COLUMNS}
    return encoder.fit(with_carrier_categories(df.select(*CATEGORY_COLUMNS).withColumns(whole), carriers))


def with_known_categories(df: DataFrame, encoder: OneHotEncoderModel) -> DataFrame:
    """Give category values without a slot the encoder's last value, whose dummies are all zero.  Null stays null."""
    known = {}
    for col, size in zip(encoder.getInputCols(), encoder.categorySizes):
        c = F.col(col)
        known[col] = F.when((c >= 0) & (c < size) & (c == F.floor(c)), c).when(
            c.isNotNull(), F.lit(float(size - 1))
        )
    return df.withColumns(known)


def one_hot(df: DataFrame, encoder: OneHotEncoderModel, stages: Transformer | None = None) -> DataFrame:
    """Add the dummy vectors, or all that ``stages``, which begin with the encoder, add.

    A value that equals no slot has only zeros; category columns stay as given.
    """
    given = {f"given_{c}": F.col(c) for c in encoder.getInputCols()}
    encoded = (stages or encoder).transform(with_known_categories(df.withColumns(given), encoder))
    return encoded.withColumns({c: F.col(f"given_{c}") for c in encoder.getInputCols()}).drop(*given)


def linear_assembler(label: str = LABEL, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=linear_inputs(label), outputCol=output)


def tree_assembler(label: str = LABEL, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=tree_inputs(label), outputCol=output)


def dummies_as_arrays(encoded: DataFrame) -> DataFrame:
    """The category columns and their dummy vectors as lists of doubles."""
    return encoded.select(
        *CATEGORY_COLUMNS, *[vector_to_array(F.col(c)).alias(c) for c in DUMMY_COLUMNS]
    )


def features_as_array(df: DataFrame, label: str, features: str = "features") -> DataFrame:
    """The label and the assembled feature vector as a list of doubles."""
    return df.select(F.col(label), vector_to_array(F.col(features)).alias("features"))


def fit_category_indexer(
    df: DataFrame, input_col: str = "features", output_col: str = "indexed", max_categories: int = MAX_CATEGORIES
) -> VectorIndexerModel:
    """Mark slots with at most ``max_categories`` distinct values as categories and number them.

    Values are numbered in ascending order, with 0.0 always taking index 0.
    Values unseen at fit time map to an extra index instead of failing.
    """
    indexer = VectorIndexer(
        inputCol=input_col, outputCol=output_col, maxCategories=max_categories, handleInvalid="keep"
    )
    return indexer.fit(df)


CATEGORY_SLOT_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("categorical", T.BooleanType(), False),
        T.StructField("categories", T.IntegerType(), True),
        T.StructField("value_index", T.MapType(T.DoubleType(), T.DoubleType()), True),
    ]
)


def category_slots(spark: SparkSession, model: VectorIndexerModel, names: list[str]) -> DataFrame:
    """One row per feature slot: whether it is a category and how its values are numbered."""
    maps = model.categoryMaps
    rows = []
    for slot, name in enumerate(names):
        m = maps.get(slot)
        if m is None:
            rows.append((slot, name, False, None, None))
        else:
            rows.append((slot, name, True, len(m), {float(k): float(v) for k, v in m.items()}))
    return spark.createDataFrame(rows, CATEGORY_SLOT_SCHEMA)
