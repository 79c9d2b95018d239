"""Two-tower model configuration, weight serialization and inference."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, isnotnull

from recfunnel.functions.hashing import id_bucket
from recfunnel.functions.vectors import dot, zeros
from recfunnel.kernels.arrays import to_list_array, to_matrix
from recfunnel.kernels.towers import Layers, forward
from recfunnel.operators.joins import lookup_join
from recfunnel.schemas import EMBEDDING_SIZE

TowerWeights = dict[str, Layers]


@dataclass(frozen=True)
class TowerConfig:
    """Fixed dimensions of one tower. Ids are hashed into ``buckets``, so the model doesn't grow with the data."""

    entity: str
    buckets: int
    inputs: int
    hidden: int
    outputs: int = EMBEDDING_SIZE

    @property
    def key(self) -> str:
        """The name of the entity's id column."""
        return f"{self.entity}_id"

    @property
    def layers(self) -> dict[str, tuple[int, int]]:
        """The (rows, columns) shape of each layer. Row i of a ``w`` layer produces output i."""
        dim = self.outputs
        return {
            "id": (self.buckets, dim),
            "w1": (self.hidden, self.inputs),
            "b1": (1, self.hidden),
            "w2": (dim, self.hidden),
            "b2": (1, dim),
            "w3": (dim, 2 * dim),
            "b3": (1, dim),
            "norm_scale": (1, dim),
            "norm_shift": (1, dim),
            "w4": (dim, dim),
            "b4": (1, dim),
        }

    def bucket(self) -> Column:
        """Return the hash bucket of the entity's id, which is its row in the id embedding table."""
        return id_bucket(self.entity, self.key, self.buckets)


USER_TOWER = TowerConfig("user", buckets=10_000, inputs=20, hidden=64)
ITEM_TOWER = TowerConfig("item", buckets=50_000, inputs=50, hidden=128)
TOWERS = (USER_TOWER, ITEM_TOWER)


def read_layers(
    weights: DataFrame, tower: TowerConfig, layer_names: Iterable[str]
) -> Layers:
    """Load the given layers of a saved tower as matrices. The rows collected are bounded by the expected shapes."""
    shapes = {name: tower.layers[name] for name in layer_names}
    layer_rows = weights.filter(
        (col("tower") == tower.entity) & col("layer").isin(*shapes)
    )
    collected = layer_rows.limit(
        sum(count for count, _ in shapes.values()) + 1
    ).toArrow()
    layers = {}
    for name, (count, width) in shapes.items():
        layer = collected.filter(pc.field("layer") == name).sort_by("row_no")
        widths = pc.list_value_length(layer["weights"]).to_numpy()
        if not np.array_equal(layer["row_no"].to_numpy(), np.arange(count)) or np.any(
            widths != width
        ):
            raise ValueError(
                f"Layer {name} of the {tower.entity} tower must have {count} rows of {width} values"
            )
        layers[name] = to_matrix(layer["weights"], np.float32)
    return layers


def build_weights_df(spark: SparkSession, towers: Mapping[str, Layers]) -> DataFrame:
    """Convert tower weights to their storage format, with one row per row of each layer's matrix."""
    layer_tables = [
        pa.table(
            {
                "tower": pa.repeat(entity, len(matrix)),
                "layer": pa.repeat(name, len(matrix)),
                "row_no": np.arange(len(matrix)),
                "weights": to_list_array(matrix.astype(np.float32, copy=False)),
            }
        )
        for entity, layers in towers.items()
        for name, matrix in layers.items()
    ]
    return spark.createDataFrame(pa.concat_tables(layer_tables))


def with_id_vectors(df: DataFrame, weights: DataFrame, tower: TowerConfig) -> DataFrame:
    """Add each id's hash ``bucket`` and its learned ``id_vector``."""
    is_id_row = (
        (col("tower") == tower.entity)
        & (col("layer") == "id")
        & (col("row_no") < tower.buckets)
    )
    id_table = weights.filter(is_id_row).selectExpr(
        "int(row_no) AS bucket", "weights AS id_vector"
    )
    # Safe to broadcast: one row per bucket regardless of the number of ids (26 MB for the item tower).
    joined = df.withColumn("bucket", tower.bucket()).join(
        broadcast(id_table), "bucket", "left"
    )
    return joined.select(*df.columns, *id_table.columns)


def with_tower_inputs(
    df: DataFrame,
    inputs: DataFrame,
    tower: TowerConfig,
    output_column: str = "tower_input",
) -> DataFrame:
    """Add the ``tower_input`` for each row's id as ``output_column``, using zeros for unknown ids."""
    # Hint a sort-merge join: Spark estimates a computed array as a single value and would broadcast too much data.
    joined = lookup_join(
        df,
        inputs.select(tower.key, col("tower_input").alias(output_column)).hint("merge"),
        tower.key,
    )
    return joined.withColumn(
        output_column, coalesce(output_column, zeros(tower.inputs))
    )


def encode(
    inputs: DataFrame, weights: DataFrame, tower: TowerConfig, value_type: str = "float"
) -> DataFrame:
    """Replace each row's ``tower_input`` with its L2-normalized ``embedding``, computed in double precision.

    The id embedding table is joined as a DataFrame. Only the dense layers (about 300 KB) are sent to every task.
    """
    dense_layers = read_layers(weights, tower, tower.layers.keys() - {"id"})
    dtype = {"float": np.float32, "double": np.float64}[value_type]

    @arrow_udf(f"array<{value_type}>")
    def embed(id_vectors: pa.Array, tower_inputs: pa.Array) -> pa.Array:
        return to_list_array(
            forward(dense_layers, to_matrix(id_vectors), to_matrix(tower_inputs))[
                0
            ].astype(dtype, copy=False)
        )

    passthrough_columns = [name for name in inputs.columns if name != "tower_input"]
    return with_id_vectors(inputs, weights, tower).select(
        *passthrough_columns, embed("id_vector", "tower_input").alias("embedding")
    )


def score_pairs(
    pairs: DataFrame, user_inputs: DataFrame, item_inputs: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add the model's cosine similarity ``score`` to each user-item pair. Each user and item is embedded once."""
    joined = pairs
    for tower, inputs in zip(TOWERS, (user_inputs, item_inputs)):
        embeddings = encode(
            with_tower_inputs(get_active_ids(pairs, tower), inputs, tower),
            weights,
            tower,
            "double",
        )
        joined = lookup_join(
            joined,
            embeddings.withColumnRenamed("embedding", f"{tower.entity}_vector"),
            tower.key,
        )
    return joined.select(
        *pairs.columns, dot("user_vector", "item_vector").alias("score")
    )


def get_active_ids(events: DataFrame, tower: TowerConfig) -> DataFrame:
    """Return the distinct non-null ids of the tower's entity in ``events``."""
    return events.filter(isnotnull(tower.key)).select(tower.key).distinct()


def compute_bucket_usage(ids: DataFrame, tower: TowerConfig) -> DataFrame:
    """Return each id's hash ``bucket`` and ``ids_in_bucket``, the number of ids that share its learned vector."""
    ids = ids.withColumn("bucket", tower.bucket())
    # Safe to broadcast: at most one row per bucket.
    bucket_counts = ids.groupBy("bucket").agg(F.count("*").alias("ids_in_bucket"))
    return ids.join(broadcast(bucket_counts), "bucket", "left").select(
        tower.key, "bucket", "ids_in_bucket"
    )
