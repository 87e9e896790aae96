"""PCA whitening: center embeddings and scale their principal components to unit variance.

Vectors are deduplicated first. Each distinct vector is weighted either by its row count or by one; the latter keeps
a heavily duplicated page from biasing the mean. Tasks compute partial scatter matrices from centered, weighted
batches, Spark sums them, and only the covariance matrix is collected to the driver. Each distinct vector is then
whitened once, and the result is joined back to the input rows.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    try_add,
    try_multiply,
    try_subtract,
    when,
    xxhash64,
    zip_with,
)

from signalframe.functions.arrays import array_literal
from signalframe.joins import join_lookup
from signalframe.llm.columns import named, pack_columns, unpack_columns
from signalframe.llm.vectors import as_matrix, is_valid_vector, quantize
from signalframe.session import configure_session
from signalframe.sources.filesystem import (
    HadoopFolder,
    new_scratch_location,
    scratch_table,
    temporary_tables,
)

# Components below this fraction of the largest variance are rounding error and cannot be scaled to unit variance.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted to `n` vectors: per-dimension `sums` and unit `components` by descending `variances`."""

    n: int
    sums: list[float]
    components: list[list[float]]
    variances: list[float]
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances]

    def save(self, spark: SparkSession, folder: str) -> None:
        HadoopFolder(spark, folder).write_json("whitening.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        return cls(**HadoopFolder(spark, folder).read_json("whitening.json"))

    def apply(self, vector: Column) -> Column:
        """Return the whitened coordinates of a valid vector, ignoring dimensions beyond those of the model."""
        n_dims = len(self.sums)
        n_components = len(self.variances)
        mean = np.array(self.sums) / max(self.n, 1)
        projection = np.reshape(self.components, (n_components, n_dims)).T / np.sqrt(
            self.variances
        )

        def project(vectors: pa.Array) -> pa.Array:
            whitened = (as_matrix(vectors, n_dims) - mean) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_components
            return pa.ListArray.from_arrays(offsets, whitened.ravel())

        return arrow_udf(project, "array<double>")(F.slice(vector, 1, n_dims))


@dataclass(frozen=True)
class WhiteningResult:
    """The whitened `rows` and their `model`.

    `identity_error` is the maximum absolute difference between the covariance of the whitened vectors and the
    identity matrix. It is near zero after fitting, and measures drift when the model was fitted to other data.
    """

    rows: DataFrame
    model: Whitening
    identity_error: float


def _compute_moments(weighted_vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total `weight`, and the weighted sums and covariance of the `vector` column.

    The mean is computed in a separate pass, since subtracting it afterwards would cause catastrophic cancellation
    for small variances.
    """
    elements = weighted_vectors.select(
        "weight", posexplode(array_prepend("vector", 1.0))
    )
    totals = sorted(
        elements.groupBy("pos").agg(F.sum(col("weight") * col("col"))).collect()
    )
    n, *sums = [total for _, total in totals] or [0]
    if not sums:
        return int(n), np.zeros(0), np.zeros((0, 0))
    mean, n_dims = np.array(sums) / n, len(sums)

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((n_dims, n_dims))
        for batch in batches:
            centered = as_matrix(batch["vector"], n_dims) - mean
            scatter += (centered.T * batch["weight"].to_numpy()) @ centered
        yield pa.record_batch(
            {"dimension": np.arange(n_dims), "products": list(scatter)}
        )

    partials = weighted_vectors.select("weight", "vector").mapInArrow(
        compute_scatter, "dimension bigint, products array<double>"
    )
    sum_products = vector_to_array(
        Summarizer.sum(array_to_vector(col("products")))
    ).alias("products")
    products = (
        partials.groupBy("dimension")
        .agg(sum_products)
        .toArrow()
        .sort_by("dimension")["products"]
    )
    return int(n), np.array(sums), as_matrix(products, n_dims) / n


def _fit_whitening(distinct_vectors: DataFrame, n_components: int | None) -> Whitening:
    n, sums, covariance = _compute_moments(distinct_vectors)
    variances, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        variances > _VARIANCE_TOLERANCE * variances.max(initial=0)
    )[::-1][:n_components]
    components = [
        (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
        for axis in eigenvectors.T[top_indices]
    ]
    return Whitening(
        n,
        sums.tolist(),
        components,
        variances[top_indices].tolist(),
        float(covariance.trace()),
    )


def whiten_embeddings(
    embeddings: DataFrame,
    vector_column: str = "embedding",
    id_column: str = "vec_id",
    n_components: int | None = None,
    count_copies: bool = False,
    model: Whitening | None = None,
) -> WhiteningResult:
    """Add a `whitened` column with each row's coordinates on the top `n_components` components (all by default).

    Each distinct vector has weight one, or with `count_copies` its row count, including duplicate rows. Covariances
    are normalized by the total weight. If `model` is given, it is applied without refitting. Identical vectors get
    identical results; `id_column` is only used to spread a skewed join key across tasks.

    A vector that is null, or has a null or non-finite element, is excluded from the fit and yields null. Shorter
    vectors, including empty ones, are zero-padded. Zero-variance directions are dropped, so a single distinct vector
    yields an empty array. Components with equal variance form an arbitrary orthogonal basis of their eigenspace, and
    each component's largest-magnitude element is positive. An existing `whitened` column is replaced, and empty
    input returns an empty result.
    """
    if n_components is not None and n_components < 1:
        raise ValueError(f"whitening needs at least one component, not {n_components}")
    spark = embeddings.sparkSession
    input_vector = named(vector_column)
    valid_vector = when(
        is_valid_vector(input_vector), input_vector.cast("array<double>")
    )
    rows = pack_columns(embeddings, id=named(id_column), vector=valid_vector)
    # Use a 128-bit hash of the vector as the join key. Like groupBy, it treats -0.0 and 0.0 as equal.
    vector_hash = concat_ws(
        " ", *(F.hex(xxhash64(lit(seed), "vector")) for seed in range(2))
    )
    digest = when(col("vector").isNotNull(), vector_hash).alias("digest")
    weight = (col("count") if count_copies else lit(1)).alias("weight")

    location = new_scratch_location(spark)
    with temporary_tables(spark):
        vector_counts = rows.groupBy("vector").count()
        distinct_vectors = scratch_table(
            vector_counts.select("vector", weight)
        ).dropna()
        model = model or _fit_whitening(distinct_vectors, n_components)
        distinct_vectors.select(
            digest, "weight", model.apply(col("vector")).alias("vector")
        ).write.parquet(location)
    whitened = spark.read.schema(
        "digest string, weight bigint, vector array<double>"
    ).parquet(location)
    _, _, covariance = _compute_moments(whitened)

    joined = join_lookup(
        rows.select("row", "id", digest), whitened.drop("weight"), "digest", "left"
    )
    identity_error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)
    return WhiteningResult(
        unpack_columns(joined, whitened=col("vector")), model, float(identity_error)
    )


def _scaled_squared_distance(vector: Column, model: Whitening) -> Column:
    """Return the squared distance from the mean, scaled by `n` squared, as an exact long (null on overflow)."""
    sums = array_literal(map(round, model.sums), "bigint")

    def scaled_diff(element: Column, dim_sum: Column) -> Column:
        return try_subtract(
            try_multiply(coalesce(element, lit(0)), lit(model.n)), dim_sum
        )

    def add_square(acc: Column, diff: Column) -> Column:
        return try_add(acc, try_multiply(diff, diff))

    return aggregate(
        zip_with(vector, sums, scaled_diff), lit(0).cast("long"), add_square
    )


def leading_components(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each valid embedding and project it onto the top four whitened components of the distinct vectors."""
    configure_session(spark)
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    quantized = embeddings.filter(is_valid_vector(col("embedding"))).select(
        "vec_id", quantize(col("embedding")).alias("x")
    )
    result = whiten_embeddings(quantized, "x", n_components=4)
    model = result.model
    with_deviation = result.rows.select(
        "vec_id",
        "whitened",
        _scaled_squared_distance(col("x"), model).alias("deviation"),
    )
    return with_deviation.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(array_literal(model.explained, "double"), "pos").alias("explained"),
        lit(result.identity_error).alias("identity_error"),
    )
