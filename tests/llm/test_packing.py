import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskgrove.llm import packing, queries
from riskgrove.llm.kernels.windows import assign_balanced_steps, pack_windows
from riskgrove.llm.vocabularies import vocabulary_path
from tests.comparison import to_tuples
from tests.llm import made_up_texts as made_up

SMALL_TIERS = packing.WindowTiers((16, 64, 256), step_tokens=512)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(path):
    encode = Tokenizer.from_file(path).encode
    return lambda text: np.array(
        [*encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def group_by_sequence(pieces):
    """Group pieces by sequence ID, asserting that they are contiguous and fit the window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= sequence[
            0
        ].window
    return sequences


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_places_each_piece_once_and_pads_only_largest_window(lengths):
    sequences = list(pack_windows(lengths, (8, 32, 64)))
    assert sorted(index for _, indices in sequences for index in indices) == list(
        range(len(lengths))
    )
    for window, indices in sequences:
        used_tokens = sum(lengths[index] for index in indices)
        assert used_tokens == window or used_tokens < window == 64


def test_fills_gaps_from_same_tier_before_shorter_tiers():
    lengths = [20, 12, 11, 10, 6, 5, 4, 4]
    actual = [
        (w, sorted(lengths[i] for i in indices))
        for w, indices in pack_windows(lengths, (8, 32))
    ]
    assert actual == [(32, [12, 20]), (32, [5, 6, 10, 11]), (8, [4, 4])]


def test_steps_group_sequences_by_window_size_and_cost():
    windows = np.array([8, 4, 8, 8, 4, 8, 8])
    costs = np.array([64, 16, 10, 50, 4, 12, 8])
    assert assign_balanced_steps(windows, costs, step_tokens=16).tolist() == [
        1,
        0,
        2,
        1,
        0,
        2,
        3,
    ]


def test_packed_token_ids_match_sentencepiece(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    texts = [None, " <s> 世界", made_up.prose(400)]
    pieces = packing.pack_documents(
        made_up.make_numbered_documents(spark, texts), path, 2, SMALL_TIERS
    ).collect()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    encode = SentencePieceProcessor(model_file=path).encode
    assert ids_by_doc == {
        doc_id: [*encode(text or ""), 2] for doc_id, text in enumerate(texts)
    }


def test_packs_sample_documents_losslessly_with_little_padding(
    spark, data_root, ids_of
):
    data_dir = f"{data_root}/sf0.001"
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
        for doc_id, ids in (
            (doc_id, ids_of(text)) for doc_id, text in to_tuples(docs_df)
        )
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    windows = [sequence[0].window for sequence in group_by_sequence(pieces).values()]
    assert sum(piece.length for piece in pieces) > 0.97 * sum(windows)
    assert len(set(windows)) > 1


def test_packing_is_independent_of_row_order_and_partitioning(spark, path):
    docs_df = made_up.make_numbered_documents(
        spark, [made_up.prose(i % 90, i) for i in range(400)]
    )

    def pack_and_collect(df):
        pieces_df = packing.chunk_documents(df, path, 2, SMALL_TIERS)
        shards = packing.plan_shards(df, 30_000)
        return sorted(packing.place_pieces(pieces_df, shards, SMALL_TIERS).collect())

    pieces = pack_and_collect(docs_df)
    assert pack_and_collect(docs_df.orderBy("text").repartition(3)) == pieces
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1
    steps = Counter(
        (seq[0].step_id, seq[0].window) for seq in group_by_sequence(pieces).values()
    )
    assert len({step for step, _ in steps}) == len(steps)
    assert (
        max(count * window for (_, window), count in steps.items())
        == SMALL_TIERS.step_tokens
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_distributes_duplicate_rows_across_all_shards(spark, path, doc_id):
    rows = [(i, made_up.prose(20, i)) for i in range(800)]
    docs_df = made_up.make_documents(spark, rows + [(doc_id, made_up.prose(20))] * 400)
    pieces_df = packing.chunk_documents(docs_df, path, 2, SMALL_TIERS)
    shards = packing.plan_shards(docs_df, 20_000)
    placed_pieces = packing.place_pieces(pieces_df, shards, SMALL_TIERS).collect()
    group_by_sequence(placed_pieces)
    assert Counter(piece[:5] for piece in placed_pieces) == Counter(
        map(tuple, pieces_df.collect())
    )
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in placed_pieces)
    assert len(shard_sizes) == shards.count > 5
    assert max(shard_sizes.values()) < 1.5 * len(placed_pieces) / shards.count


def test_single_long_document_is_not_flagged_as_skewed_key(spark):
    docs_df = made_up.make_numbered_documents(spark, [made_up.prose(5000), "short"])
    assert not packing.plan_shards(docs_df, 1000).has_crowded_id


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, path, ids_of):
    packed_df = packing.pack_documents(made_up.make_edge_case_documents(spark), path, 2)
    pieces = packed_df.collect()
    group_by_sequence(pieces)
    sequences = packing.assemble_sequences(packed_df, pad_id=1).collect()
    tokens = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences}
    assert all(len(tokens[row.sequence_id]) == row.window for row in sequences)
    actual = Counter(
        (
            p.doc_id,
            p.start,
            tokens[p.sequence_id][p.offset : p.offset + p.length].tobytes(),
        )
        for p in pieces
    )
    assert actual == Counter(
        (doc_id, start, ids[start : start + 4096].tobytes())
        for doc_id, ids in (
            (doc_id, ids_of(text)) for doc_id, text in made_up.EDGE_CASE_ROWS
        )
        for start in range(0, len(ids), 4096)
    )


def test_handles_empty_input_and_rejects_invalid_tiers(spark, path):
    assert (
        packing.pack_documents(made_up.make_documents(spark, []), path, 2).collect()
        == []
    )
    for windows in ((), (64, 16), (0, 16), (1 << 20,)):
        with pytest.raises(ValueError):
            packing.WindowTiers(windows)


def test_checksums_match_packed_token_ids(spark, tmp_path, monkeypatch):
    captured_dfs = []
    place_pieces = packing.place_pieces

    def place_and_capture(*args):
        captured_dfs.append(place_pieces(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(packing, "place_pieces", place_and_capture)
    texts = [made_up.prose(word_count, word_count) for word_count in (3, 40, 5000)]
    made_up.make_numbered_documents(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df = queries.packed_pieces(spark, str(tmp_path)).select(
        "sequence_id", "offset", "ids_crc32"
    )
    assert "ids" in captured_dfs[0].columns
    expected = [
        (row.sequence_id, row.offset, zlib.crc32(row.ids))
        for row in captured_dfs[0].collect()
    ]
    assert sorted(to_tuples(actual_df)) == sorted(expected)
