import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from riskgrove.llm import near_duplicates
from riskgrove.llm.components import find_connected_components
from riskgrove.llm.kernels.bit_planes import find_pairs_within_radius, spanning_links
from riskgrove.llm.near_duplicates import (
    SimHashSettings,
    drop_near_duplicates,
    find_fingerprint_roots,
    find_near_duplicate_groups,
)
from riskgrove.llm.queries import simhash_groups
from riskgrove.sources.tables import local_table
from tests.comparison import to_tuples
from tests.llm import made_up_texts as made_up


def simhash(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a, b):
    return ((int(a) ^ int(b)) % 2**64).bit_count()


def connected_components(nodes, edges):
    """Map each node to its connected component, a set shared by all of its members."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def cluster_fingerprints(fingerprints, radius=2):
    return connected_components(
        fingerprints,
        (p for p in combinations(fingerprints, 2) if hamming_distance(*p) <= radius),
    )


def groups_by_brute_force(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    clusters = cluster_fingerprints({fp for _, fp in fingerprints})
    with_id = [pair for pair in fingerprints if pair[0] is not None]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (i for i, other_fp in with_id if other_fp in clusters[fp]), default=None
            ),
        )
        for doc_id, fp in fingerprints
    )


def generate_clustered_fingerprints(count, n_clusters, seed=0):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    flip_masks = (
        sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
        for _ in range(count)
    )
    return np.unique(
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64).view(
            np.int64
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_brute_force_within_each_bucket(radius):
    fingerprints = np.random.default_rng(radius).choice(
        generate_clustered_fingerprints(400, 3), 330
    )
    bucket_sizes = [1, 63, 2, 64, 129, 1, 70]
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = [
        pair
        for pairs in find_pairs_within_radius(fingerprints, bucket_end, radius)
        for pair in zip(*pairs)
    ]
    assert actual == [
        (i, j)
        for i in range(len(fingerprints))
        for j in range(i + 1, bucket_end[i])
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


def test_dense_bucket_yields_spanning_tree_across_batches():
    table = pa.table({"bucket": [7] * 512, "fingerprint": range(512)})
    edges = pa.Table.from_batches(spanning_links(table.to_batches(100), 2))
    assert to_tuples(edges) == [(node, 0) for node in range(1, 512)]


def test_splitting_oversized_buckets_preserves_connectivity(spark, tiny_slices):
    fingerprints = generate_clustered_fingerprints(500, 2).tolist()
    df = local_table(spark, "fingerprint bigint", zip(fingerprints))
    settings = SimHashSettings(max_bucket=40)
    buckets = near_duplicates._build_candidate_buckets(df, settings).collect()
    assert max(Counter(row.bucket for row in buckets).values()) <= 40
    expected = {
        fp: min(group)
        for fp, group in cluster_fingerprints(fingerprints).items()
        if fp > min(group)
    }
    assert dict(find_fingerprint_roots(df, settings).collect()) == expected


def test_finds_connected_components_of_chain_and_star_graphs(spark, tiny_slices):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    chain = zip(nodes[:99], nodes[1:])
    star = ((nodes[100], leaf) for leaf in nodes[100:300])
    edges = [*chain, *star, *zip(nodes[300::2], nodes[301::2])] * 2
    expected = {
        n: min(group)
        for n, group in connected_components(nodes, edges).items()
        if n > min(group)
    }
    roots = find_connected_components(
        local_table(spark, "node bigint, other bigint", edges)
    )
    assert sorted(roots.collect()) == sorted(expected.items())


def test_sample_document_groups_match_brute_force(spark, data_root, tmp_path):
    sample = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs = to_tuples(sample.select("doc_id", "text"))
    docs += [(1000 * n - i, text + " more" * n) for i, text in docs for n in (1, 2)]
    made_up.make_documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (i, f"{fp:016x}", group) for i, fp, group in groups_by_brute_force(docs)
    ]
    assert sorted(to_tuples(simhash_groups(spark, str(tmp_path)))) == sorted(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_handles_edge_cases(spark):
    actual = find_near_duplicate_groups(
        made_up.make_edge_case_documents(spark)
    ).collect()
    actual_unsigned = Counter(
        (doc_id, fp % 2**64, group) for doc_id, fp, group in actual
    )
    assert actual_unsigned == groups_by_brute_force(made_up.EDGE_CASE_ROWS)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = made_up.EDGE_CASE_ROWS[3][1]
    duplicates = [(None, long_text), (9, long_text.upper() + " more")]
    docs = made_up.with_conflicting_columns(
        made_up.make_documents(spark, made_up.EDGE_CASE_ROWS + duplicates)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(*made_up.EDGE_CASE_ROWS[i], "extra") for i in (0, 3, 4, 6, 7, 8)]
    assert Counter(to_tuples(deduplicated.select("doc_id", "text", "row"))) == Counter(
        expected
    )


@pytest.mark.parametrize("repeats", [0, 300])
def test_aggregates_texts_only_when_duplicate_rows_exist(spark, repeats):
    rows = [(doc_id, made_up.prose(40, doc_id % 20)) for doc_id in range(60)]
    deduplicated = drop_near_duplicates(
        made_up.make_documents(spark, rows + [rows[3], rows[25]] * repeats)
    )
    assert ("first(row" in made_up.physical_plan(deduplicated)) == bool(repeats)
    assert sorted(to_tuples(deduplicated)) == rows[:20]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(made_up.make_documents(spark, [])).collect() == []
