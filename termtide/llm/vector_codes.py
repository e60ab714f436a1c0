"""Product quantisation (Jégou, Douze and Schmid, 2011) to one byte per subvector, in exact integer arithmetic.

Each subspace has a codebook fitted by k-means on all vectors. An iteration is a single pass: tasks assign blocks of
vectors with ``exact_gemm`` and shuffle only per-centroid partial sums. Integer sums are order-independent, so the
codebooks don't depend on partitioning or task retries. Skew is harmless too: a centroid assigned a third of all
vectors costs no more than any other.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, arrow_udf, asc_nulls_last, col, size

from termtide.executors import ship_package
from termtide.llm.arrays import lengths_to_offsets
from termtide.llm.exact_gemm import nearest
from termtide.llm.frames import wrap_in_struct, unwrap_struct

ROWS_PER_BLOCK = 1_024
# Sums over this many rows fit in int64 as long as components stay below COMPONENT_LIMIT.
ROWS_PER_SUM = 1 << 15
COMPONENT_LIMIT = 1 << 47


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids in ``entries``, indexed by (subspace, centroid, dimension). A value x maps to floor(scale * x)."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """A digest of the centroids, used to match stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add each embedding's ``code`` (one byte per subvector) and squared ``error`` in scaled units.

        Rows rejected by ``filter_valid_embeddings`` are dropped. Each subvector is assigned its nearest centroid, with
        ties going to the lowest index. Short vectors are zero-padded. Duplicate rows are preserved, other columns may
        be null, and existing columns with the same names are overwritten. Empty input gives an empty result.
        """
        ship_package(vectors.sparkSession)

        @arrow_udf("code binary, errors array<bigint>")
        def encode_batch(embeddings: pa.Array) -> pa.Array:
            _, codes, errors = (
                np.concatenate(blocks) for blocks in zip(*self._assign(embeddings))
            )
            codes = pa.array(
                [code.tobytes() for code in codes.astype(np.uint8)], pa.binary()
            )
            errors = pa.FixedSizeListArray.from_arrays(
                errors.ravel(), errors.shape[1]
            ).cast(pa.list_(pa.int64()))
            return pa.StructArray.from_arrays([codes, errors], ["code", "errors"])

        encoded = wrap_in_struct(
            filter_valid_embeddings(vectors), coded=encode_batch("embedding")
        )
        error = sum(col("coded.errors")[part] for part in range(len(self.entries)))
        return unwrap_struct(
            encoded.select("row", "coded.code", error.alias("error")), "code", "error"
        )

    def decode(self, encoded: DataFrame, output_col: str = "decoded") -> DataFrame:
        """Add the vector reconstructed from each ``code``, overwriting ``output_col`` if it exists.

        The vector is null if the code is null or invalid for these codebooks.
        """
        ship_package(encoded.sparkSession)

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            parts, num_centroids, subvector_dim = self.entries.shape
            is_valid = (
                pc.equal(pc.binary_length(codes), parts)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            centroid_ids = np.frombuffer(
                b"".join(codes.filter(is_valid).to_pylist()), np.uint8
            ).reshape(-1, parts)
            in_range = (centroid_ids < num_centroids).all(axis=1)
            is_valid[is_valid] = in_range
            components = (
                self.entries[np.arange(parts), centroid_ids[in_range]].ravel()
                / self.scale
            )
            offsets = pa.array(
                lengths_to_offsets(is_valid * parts * subvector_dim), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, components, mask=pa.array(~is_valid)
            )

        return encoded.withColumn(output_col, decode_batch("code"))

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Run one k-means iteration, moving each centroid to the floored mean of its subvectors, if it has any."""
        partial_sums = vectors.select("embedding").mapInArrow(
            self._tally, "cell bigint, total bigint"
        )
        totals = (
            partial_sums.groupBy("cell")
            .agg(F.sum(col("total").cast("decimal(28,0)")).alias("total"))
            .toArrow()
        )
        stats = np.zeros(self._tally_shape, object)
        stats.ravel()[totals["cell"].to_numpy()] = list(
            map(int, totals["total"].to_pylist())
        )
        sums, counts = stats[..., :-1], stats[..., -1:]
        return replace(
            self,
            entries=np.where(
                counts > 0, sums // np.maximum(counts, 1), self.entries
            ).astype(np.int64),
        )

    @property
    def _tally_shape(self) -> tuple[int, int, int]:
        """The shape of the aggregation buffer: per subspace and centroid, the component sums followed by the count."""
        parts, num_centroids, subvector_dim = self.entries.shape
        return parts, num_centroids, subvector_dim + 1

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.arange(math.prod(self._tally_shape)).reshape(self._tally_shape)
        for embeddings in (
            block
            for batch in batches
            for block in _iter_blocks(batch["embedding"], ROWS_PER_SUM)
        ):
            totals = np.zeros(cells.size, np.int64)
            for points, codes, _ in self._assign(embeddings):
                points_with_count = np.pad(
                    points, [(0, 0), (0, 0), (0, 1)], constant_values=1
                )
                np.add.at(
                    totals,
                    cells[np.arange(len(cells)), codes].ravel(),
                    points_with_count.ravel(),
                )
            nonzero_cells = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_cells, "total": totals[nonzero_cells]}
            )

    def _assign(
        self, embeddings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's fixed-point subvectors, their nearest centroid ids and the squared distances to them."""
        parts, _, subvector_dim = self.entries.shape
        for block in _iter_blocks(embeddings, ROWS_PER_BLOCK):
            points = _to_fixed_point(block, self.scale, parts, subvector_dim)
            codes, errors = zip(*map(nearest, points.swapaxes(0, 1), self.entries))
            yield points, np.column_stack(codes), np.column_stack(errors)


def filter_valid_embeddings(vectors: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is non-null and has no null, NaN or infinite components."""
    # ``array_contains`` returns null if there is no match and the array contains a null, so those rows are dropped too.
    components = col("embedding").cast("array<double>")
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(components, value) for value in (math.nan, math.inf, -math.inf)
    )
    return vectors.filter(~(has_nan | has_pos_inf | has_neg_inf))


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    num_centroids: int = 256,
    iterations: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit a codebook for each of ``parts`` equal, contiguous subspaces from rows of ``vec_id`` and ``embedding``.

    Uses all rows that pass ``filter_valid_embeddings``, including duplicates. Centroids are initialised from the
    ``num_centroids`` vectors with the smallest ids, or from all vectors if there are fewer. Null ids sort last, and
    ties are broken by the embedding. Vectors are zero-padded to the maximum length, rounded up to a multiple of
    ``parts``. Other columns are ignored, and empty input gives empty codebooks.
    """
    if parts < 1 or not 1 <= num_centroids <= 256:
        raise ValueError(
            "A code has at least one part, and a part's codebook from 1 to 256 entries."
        )
    ship_package(vectors.sparkSession)
    vectors = filter_valid_embeddings(vectors.select("vec_id", "embedding"))
    subvector_dim = math.ceil(
        (vectors.agg(F.max(size("embedding"))).first()[0] or 0) / parts
    )
    seeds = vectors.orderBy(asc_nulls_last("vec_id"), "embedding").take(num_centroids)
    seed_vectors = pa.array([seed.embedding for seed in seeds], pa.list_(pa.float64()))
    codebooks = Codebooks(
        np.ascontiguousarray(
            _to_fixed_point(seed_vectors, scale, parts, subvector_dim).swapaxes(0, 1)
        ),
        scale,
    )
    for _ in range(iterations if seeds else 0):
        codebooks = codebooks.refined(vectors)
    return codebooks


def _to_fixed_point(
    embeddings: pa.Array, scale: int, parts: int, subvector_dim: int
) -> np.ndarray:
    """Scale and floor the embeddings into an integer array indexed by (vector, subspace, dimension)."""
    lengths = embeddings.value_lengths().to_numpy()
    scaled = np.floor(embeddings.flatten().to_numpy().astype(np.float64) * scale)
    if lengths.max(initial=0) > parts * subvector_dim:
        raise ValueError(
            f"The codebooks are for vectors of at most {parts * subvector_dim} components."
        )
    if np.abs(scaled).max(initial=0) >= COMPONENT_LIMIT:
        raise OverflowError(
            "A scaled component is too large for exact sums. Choose a smaller scale."
        )
    points = np.zeros((len(lengths), parts * subvector_dim), np.int64)
    points[np.arange(parts * subvector_dim) < lengths[:, None]] = scaled
    return points.reshape(len(lengths), parts, subvector_dim)


def _iter_blocks(rows: pa.Array, block_size: int) -> Iterator[pa.Array]:
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )
