"""Random sampling for training, designed so a given seed produces the same forest as MLlib.

Rows are sampled in the JVM with MLlib's samplers, because PySpark's samplers use different random
number generators. Results depend on a row's partition and its position within that partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DRAWS_PER_RUN = 1 << 16

_JAVA_MULTIPLIER = 0x5DEECE66D
_BAGGED_POINT = "org.apache.spark.ml.tree.impl.BaggedPoint"


def sample_for_thresholds(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample roughly the fraction ``share`` of rows for computing candidate split thresholds."""
    if share >= 1:
        return rows
    spark = rows.sparkSession
    state = _hash_seeds(np.array([seed], np.int64))
    sample = rows._jdf.javaRDD().sample(
        False, share, _next_bits(state, 32).astype(np.int32).item()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
    )


def bootstrap_samples(
    spark: SparkSession, parts: int, size: int, seed: int
) -> DataFrame:
    """Generate bootstrap counts for at least ``size`` positions in each of ``parts`` partitions.

    The ``counts`` are returned in order, in chunks of up to ``DRAWS_PER_RUN`` per row. Emitting
    one row per draw would cost several times as much as the sampling itself.
    """
    jvm = spark._jvm
    chunk_size = min(size, DRAWS_PER_RUN)
    chunks_df = spark.range(0, parts * math.ceil(size / chunk_size), 1, parts).select(
        lit(0)
    )
    zeros_rdd = getattr(chunks_df._jdf, "as")(
        jvm.org.apache.spark.sql.Encoders.INT()
    ).rdd()
    unit_weight = jvm.PythonUtils.toScalaMap({0: 1.0})
    bagged_rdd = getattr(jvm, _BAGGED_POINT).convertToBaggedRDD(
        zeros_rdd, 1.0, chunk_size, True, unit_weight, seed
    )
    return DataFrame(
        spark._jsparkSession.createDataset(
            bagged_rdd, _build_counts_encoder(spark)
        ).toDF(),
        spark,
    )


def _build_counts_encoder(spark: SparkSession) -> JavaObject:
    """Build an encoder that maps MLlib's ``BaggedPoint.subsampleCounts`` to a ``counts`` column."""
    jvm = spark._jvm
    sql = jvm.org.apache.spark.sql
    option = jvm.scala.Option
    encoders = sql.catalyst.encoders.AgnosticEncoders
    array_encoder = encoders.ArrayEncoder(sql.Encoders.scalaInt(), False)
    getter = "subsampleCounts"
    counts_field = encoders.EncoderField(
        "counts",
        array_encoder,
        False,
        sql.types.Metadata.empty(),
        option.apply(getter),
        option.empty(),
    )
    class_tag = jvm.scala.reflect.ClassTag.apply(
        jvm.java.lang.Class.forName(_BAGGED_POINT)
    )
    return encoders.JavaBeanEncoder(class_tag, jvm.PythonUtils.toSeq([counts_field]))


def get_tree_queue_order(spark: SparkSession, trees: Sequence[int]) -> list[int]:
    """Return tree ids in Scala map order, in which their new nodes queue for feature sampling."""
    scala_map = spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(trees), 0))
    return [
        int(tree_id) for tree_id in scala_map.keysIterator().mkString(",").split(",")
    ]


def sample_feature_subsets(
    seed: int, first: int, count: int, features: int, size: int
) -> np.ndarray:
    """Draw ``count`` reservoir samples of ``size`` features, starting at RNG offset ``first``."""
    states = _hash_seeds(_generate_java_longs(seed, first + count)[first:])
    subsets = np.tile(np.arange(size), (count, 1))
    for feature in range(size, features):
        uniform = ((_next_bits(states, 26) << 27) + _next_bits(states, 27)) / 2.0**53
        slot = (uniform * (feature + 1)).astype(np.intp)
        subsets[slot < size, slot[slot < size]] = feature
    return subsets


def _generate_java_longs(seed: int, count: int) -> np.ndarray:
    """Return the first ``count`` values of ``java.util.Random(seed).nextLong()``."""
    powers = np.cumprod(np.full(2 * count, _JAVA_MULTIPLIER, np.uint64))
    initial_state = np.uint64((seed ^ _JAVA_MULTIPLIER) % 2**48)
    states = powers * initial_state + 11 * (np.cumsum(powers) - powers + 1)
    halves = (states >> 16).astype(np.int32).astype(np.int64)
    return (halves[::2] << 32) + halves[1::2]


def _hash_seeds(seeds: np.ndarray) -> np.ndarray:
    """Derive a xorshift state for each seed from two chained MurmurHash3 hashes of its bytes."""
    words = seeds.astype(">i8").view("<u4").reshape(-1, 2).T * np.uint32(0xCC9E2D51)
    words = (words << 15 | words >> 17) * np.uint32(0x1B873593)

    def murmur3_hash(value: np.ndarray) -> np.ndarray:
        for word in words:
            value = value ^ word
            value = (value << 13 | value >> 19) * 5 + np.uint32(0xE6546B64)
        value = value ^ 8
        value = (value ^ value >> 16) * np.uint32(0x85EBCA6B)
        value = (value ^ value >> 13) * np.uint32(0xC2B2AE35)
        return value ^ value >> 16

    low_bits = murmur3_hash(np.full(len(seeds), 0x3C074A61, np.uint32))
    return murmur3_hash(low_bits).astype(np.uint64) << 32 | low_bits


def _next_bits(states: np.ndarray, num_bits: int) -> np.ndarray:
    """Advance xorshift states in place and return their lowest ``num_bits`` bits."""
    states ^= states << 21
    states ^= states >> 35
    states ^= states << 4
    return states & np.uint64(2**num_bits - 1)
