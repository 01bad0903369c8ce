"""Hard negative mining for contrastive training: rows of other labels scoring close to a positive.

Vectors are quantized to integers, so scores are exact on any machine, and staged with their norms
and their angles to a few reference directions. Two `angular` searches follow: one for each
anchor's positives, and one for the negatives in the score window below each positive.

Both searches run on tiles, each pairing a block of anchors with a block of candidate rows. Blocks
are hash-partitioned by id, so they are balanced regardless of label or vector skew, and each tile
emits only its top-k rows.

Candidate blocks are searched in waves, each several times larger than all previous waves combined.
A wave only looks for rows that outrank the current top k, so its windows start out narrow and its
output size does not grow with its number of blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.angular import (
    VectorBatch,
    WindowSearch,
    compute_angles,
    fit_centroids,
)
from footfall.llm.tasks import repartition_by_shard, map_batches, batch_udf
from footfall.operators.joins import semi_join_ids
from footfall.operators.ranking import top_per_group
from footfall.session import staged

_ANCHOR_BATCH_SIZE = 1024
_SEARCH_RESULT_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)
_WINDOW_KEYS = ["anchor_id", "positive_id"]
_WAVE_GROWTH = 8
_LEAST, _MOST = -(2**63), 2**63 - 1
# The score of any two vectors with norms below this limit fits in 64 bits.
_MAX_NORM = 2**31 - 1


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. A component x is quantized to floor(`scale` * x); scores are inner products.

    Each anchor gets its top `positives`. Each positive gets the top `negatives` whose scores are
    between the two `percents` of the positive's score.

    The remaining settings only affect performance. The reference `directions` are fitted on at
    most `sample_rows` rows, and a block holds about `block_values` components and angles.
    """

    scale: float = 256.0
    positives: int = 5
    negatives: int = 10
    percents: tuple[int, int] = (30, 90)
    directions: int = 16
    sample_rows: int = 4096
    block_values: int = 1 << 22


@dataclass(frozen=True)
class _VectorIndex:
    """Staged vectors of at most `width` dimensions, and the block counts used to partition them."""

    rows: DataFrame
    width: int
    anchor_blocks: int
    row_blocks: int
    first_wave: int

    def waves(self) -> Iterator[range]:
        """Yield geometrically growing ranges of block indices that cover all candidate blocks."""
        start, stop = 0, self.first_wave
        while start < self.row_blocks:
            yield range(start, min(stop, self.row_blocks))
            start, stop = stop, stop * _WAVE_GROWTH


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets for the anchors among rows with `vec_id`, `embedding` and an integer `label`.

    Returns `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`,
    `positive_score` and `negative_score`. Positives are other rows with the anchor's label;
    negatives have a different label. Rows rank by score descending, then id ascending. The result
    is identical to a brute-force search over all pairs.

    A row is dropped if its id, label, vector or any component is null, if a component is not
    finite, or if its scaled norm is at least 2^31 - 1, since scores could overflow. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the smallest (label, vector). Other
    columns are only used to evaluate `is_anchor`. Empty input produces empty output.
    """
    index = _build_index(embeddings, is_anchor, config)
    anchors = index.rows.filter("is_anchor").selectExpr("vec_id AS anchor_id")
    defaults = {"positive_id": 0, "positive_score": 0, "low": _LEAST, "high": _MOST}
    unbounded_df = anchors.withColumns(
        {name: F.lit(n).cast("long") for name, n in defaults.items()}
    )

    low, high = (
        f"CAST(score AS decimal(19)) * {percent} / 100" for percent in config.percents
    )
    windows = _search_top_k(
        index, unbounded_df, config.positives, same_label=True
    ).selectExpr(
        "anchor_id",
        "vec_id AS positive_id",
        "score AS positive_score",
        f"bigint(ceil({low})) AS low",
        f"bigint(floor({high})) AS high",
    )
    windows = staged(windows, "positives")
    return _search_top_k(index, windows, config.negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _build_index(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig
) -> _VectorIndex:
    vectors = _quantize_embeddings(embeddings, is_anchor, config.scale)
    max_width = F.greatest(F.max(F.size("vector")), F.lit(1))
    width, num_rows, num_anchors = vectors.agg(
        max_width, F.count("*"), F.count_if("is_anchor")
    ).first()
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(config.sample_rows)
        .toArrow()["vector"]
    )
    directions = fit_centroids(
        _to_matrix(sample.combine_chunks(), width), config.directions
    )

    def compute_norms_and_angles(column: pa.Array) -> pa.Array:
        matrix = _to_matrix(column, width)
        angles = compute_angles(directions, matrix).astype(np.float32)
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(directions)
        arrays = np.linalg.norm(matrix, axis=1), pa.ListArray.from_arrays(
            offsets, angles.ravel()
        )
        return pa.StructArray.from_arrays(arrays, ["norm", "angles"])

    norm_and_angles = batch_udf(
        compute_norms_and_angles, "norm double, angles array<float>"
    )("vector")
    indexed_df = vectors.withColumn("place", norm_and_angles).select(
        *vectors.columns, "place.*"
    )
    block_size = max(config.block_values // (width + config.directions), 1)
    anchor_blocks = max(math.ceil(num_anchors / block_size), 1)
    first_wave = math.ceil(
        embeddings.sparkSession.sparkContext.defaultParallelism / anchor_blocks
    )
    row_blocks = max(math.ceil(num_rows / block_size), first_wave)
    return _VectorIndex(
        staged(indexed_df, "angles"), width, anchor_blocks, row_blocks, first_wave
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Stage valid, deduplicated rows with their quantized `vector`.

    Full rows are shuffled only for duplicate ids.
    """

    def scale_vectors(column: pa.ListArray) -> pa.ListArray:
        lengths = np.asarray(column.value_lengths().fill_null(0))
        row_indices = np.arange(len(column)).repeat(lengths)
        components = column.flatten().cast(pa.float64(), safe=False).fill_null(math.nan)
        with np.errstate(over="ignore", invalid="ignore"):
            scaled = scale * np.asarray(components)
            norms = np.sqrt(np.bincount(row_indices, scaled * scaled, len(column)))
        # A null or non-finite component makes the norm infinite or NaN, which also fails this check.
        is_valid = (norms < _MAX_NORM) & np.asarray(column.is_valid())
        offsets = np.append(0, np.cumsum(lengths * is_valid)).astype(np.int32)
        quantized = np.floor(scaled[is_valid[row_indices]]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, quantized, mask=pa.array(~is_valid))

    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        batch_udf(scale_vectors, "array<int>")("embedding").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid_df = staged(rows, "vectors").dropna()
    id_counts = valid_df.groupBy("vec_id").count()
    duplicate_ids = staged(id_counts.filter("count > 1").select("vec_id"), "repeated")
    if duplicate_ids.isEmpty():
        return valid_df
    min_row = F.min(F.struct("label", "vector", "is_anchor")).alias("row")
    deduped_df = (
        semi_join_ids(valid_df, duplicate_ids)
        .groupBy("vec_id")
        .agg(min_row)
        .select("vec_id", "row.*")
    )
    return staged(
        valid_df.join(duplicate_ids, "vec_id", "left_anti").unionByName(deduped_df),
        "vectors",
    )


def _search_top_k(
    index: _VectorIndex, windows: DataFrame, count: int, same_label: bool
) -> DataFrame:
    """Return the top `count` index rows in each of the score `windows`, with their `rank`."""
    first_wave, *remaining_waves = index.waves()
    order = [F.desc("score"), "vec_id"]

    def search_wave(wave: range, query_windows: DataFrame) -> DataFrame:
        return _search_tiles(
            _build_tiles(index, query_windows, wave), index.width, count, same_label
        )

    matches = search_wave(first_wave, windows.withColumn("last_id", F.lit(_MOST)))
    for wave in remaining_waves:
        top_k = staged(top_per_group(matches, _WINDOW_KEYS, order, count), "best")
        kth_rows = top_k.filter(F.col("rank") == count).select(
            *_WINDOW_KEYS, "score", "vec_id"
        )
        thresholds = {
            "low": F.nvl("score", "low"),
            "last_id": F.nvl("vec_id", F.lit(_MOST)),
        }
        narrowed_windows = windows.join(kth_rows, _WINDOW_KEYS, "left").withColumns(
            thresholds
        )
        matches = search_wave(wave, narrowed_windows).unionByName(top_k.drop("rank"))
    return top_per_group(matches, _WINDOW_KEYS, order, count)


def _search_tiles(
    tiles: DataFrame, width: int, count: int, same_label: bool
) -> DataFrame:
    """Return each tile's top `count` rows for each of its anchors' `windows`."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_shard_tables(batches):
            rows = tile.filter(tile["windows"].is_null()).combine_chunks().to_batches()
            chunks = [
                chunk
                for batch in rows
                for chunk in _to_vector_batch(batch, width).runs(same_label)
            ]
            anchors = tile.filter(tile["windows"].is_valid()).combine_chunks()
            for batch in anchors.to_batches(_ANCHOR_BATCH_SIZE):
                *positives, low, high, last_ids = map(
                    np.asarray, batch["windows"].flatten().flatten()
                )
                anchor_indices = np.arange(len(batch)).repeat(
                    batch["windows"].value_lengths()
                )
                vectors = _to_vector_batch(batch, width)
                search = WindowSearch(
                    vectors, anchor_indices, (low, high), count, same_label, last_ids
                )
                for chunk in chunks:
                    search.offer(chunk)
                windows, scores, ids = search.best()
                query_cols = (
                    column[windows]
                    for column in (vectors.ids[anchor_indices], *positives)
                )
                yield pa.record_batch(
                    [*query_cols, ids, scores], _SEARCH_RESULT_SCHEMA.split()[::2]
                )

    return map_batches(tiles, search_tiles, _SEARCH_RESULT_SCHEMA)


def _build_tiles(index: _VectorIndex, windows: DataFrame, wave: range) -> DataFrame:
    """Pair each candidate block in `wave` with each anchor block, using one `shard` per pair."""
    anchor_blocks = index.anchor_blocks
    window_list = F.collect_list(
        F.struct("positive_id", "positive_score", "low", "high", "last_id")
    )
    windows_by_anchor = (
        windows.groupBy("anchor_id").agg(window_list).toDF("vec_id", "windows")
    )
    anchors = index.rows.filter("is_anchor").join(windows_by_anchor, "vec_id")

    def replicate_to_shards(
        df: DataFrame, block_expr: str, num_copies: int, shard_expr: str
    ) -> DataFrame:
        replicated_df = df.selectExpr(
            "*", f"{block_expr} AS own", f"explode(sequence(0L, {num_copies - 1})) met"
        )
        return replicated_df.selectExpr(*df.columns, f"int({shard_expr}) AS shard")

    wave_block_expr = f"pmod(xxhash64(vec_id), {index.row_blocks}) - {wave.start}"
    wave_rows = index.rows.filter(F.expr(wave_block_expr).between(0, len(wave) - 1))
    rows = replicate_to_shards(
        wave_rows, wave_block_expr, anchor_blocks, f"own * {anchor_blocks} + met"
    )
    queries = replicate_to_shards(
        anchors,
        f"pmod(xxhash64(vec_id), {anchor_blocks})",
        len(wave),
        f"met * {anchor_blocks} + own",
    )
    return repartition_by_shard(
        queries.unionByName(rows, allowMissingColumns=True), len(wave) * anchor_blocks
    )


def _iter_shard_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    slices = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(
            *np.unique(batch["shard"], True, return_counts=True)[1:]
        )
    )
    for _, shard_batches in groupby(slices, lambda batch: batch["shard"][0]):
        yield pa.Table.from_batches(shard_batches)


def _to_vector_batch(rows: pa.RecordBatch, width: int) -> VectorBatch:
    ids, labels, norms = (
        np.asarray(rows[name]) for name in ("vec_id", "label", "norm")
    )
    angles = np.asarray(rows["angles"].flatten(), float).reshape(len(rows), -1)
    return VectorBatch(ids, labels, _to_matrix(rows["vector"], width), norms, angles)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int32)
    matrix[np.arange(width) < np.asarray(vectors.value_lengths())[:, None]] = (
        vectors.flatten()
    )
    return matrix
