import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from riskgrove.llm import queries
from riskgrove.llm.kernels import pre_tokens, sentence_pieces
from riskgrove.llm.token_counts import whole_tokens, with_token_counts
from riskgrove.llm.vocabularies import read_definition, vocabulary_path
from tests.comparison import assert_same_rows, to_tuples
from tests.llm import made_up_texts as made_up

VOCABULARIES = (queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY)
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *" " * 6,
    *"\n\r\t\x0b\x1c\x85\xa0\u2003\u3000\u200b\x00",
    *"aZéÉßİΣςя世🙂07.,'<|>=\u0301\u0338",
    *[
        "the",
        "word",
        "'s",
        "'ll",
        "'RE",
        "<|endoftext|>",
        "<|startoftext|>",
        "endoftext",
    ],
]
FRAGMENT_STRATEGY = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=25).map("".join)


@cache
def coders(name):
    definition = read_definition(vocabulary_path(name))
    count_tokens = pre_tokens.token_counter(definition, whole_tokens(definition))
    return (
        Tokenizer.from_str(definition),
        count_tokens,
        pre_tokens.token_encoder(definition, 2),
    )


@cache
def piece_coders():
    definition = read_definition(vocabulary_path(SENTENCEPIECE_MODEL))
    count_tokens = sentence_pieces.token_counter(definition, whole_tokens(definition))
    return SentencePieceProcessor(model_proto=definition), count_tokens


def reference_token_counts(rows):
    tokenizer = coders(queries.COUNTING_VOCABULARY)[0]
    texts = [text or "" for _, text in rows]
    counts = map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    return [
        (row[0], len(text.encode()), n, n > 512)
        for row, text, n in zip(rows, texts, counts)
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_chunked_ids_and_counts_match_reference_tokenizer(name, texts):
    tokenizer, count_tokens, encode = coders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert count_tokens(pa.array(texts)).to_pylist() == [len(ids) for ids in expected]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [[*ids, 2] for ids in expected]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6),
    glue=st.sampled_from(["\u2581", "<s>", " "]),
)
def test_word_level_token_counting_matches_sentencepiece(texts, glue):
    tokenizer, count_tokens = piece_coders()
    texts = [*texts, glue.join(texts)]
    assert count_tokens(pa.array(texts)).to_pylist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_sentencepiece_model_handles_edge_case_rows(spark):
    path, (tokenizer, _) = vocabulary_path(SENTENCEPIECE_MODEL), piece_coders()
    single_tokens = whole_tokens(read_definition(path))
    assert "\u2581the" in single_tokens and not single_tokens & {"<s>", "<0x41>"}
    rows = with_token_counts(made_up.make_edge_case_documents(spark), path).collect()
    expected = [len(tokenizer.encode(text or "")) for _, text in made_up.EDGE_CASE_ROWS]
    assert [row.n_tokens for row in rows] == expected


def test_whole_tokens_excludes_entries_unreachable_by_bpe_merges(monkeypatch):
    monkeypatch.setattr(pre_tokens, "_MAX_REMEMBERED_BYTES", 1)
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    definition = tokenizer.to_str()
    assert whole_tokens(definition) == {"a", "b", "c", "ab", "bc"}
    count_tokens = pre_tokens.token_counter(definition, whole_tokens(definition))
    for _ in range(2):
        assert count_tokens(pa.array(["abc", "ab bc", "abc"])).to_pylist() == [2, 2, 2]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_definition(vocabulary_path(queries.COUNTING_VOCABULARY)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(config)
    text = "one,two.\nThree"
    ids = pre_tokens.token_encoder(definition, 2)(pa.array([text]))[0].as_py()
    expected = Tokenizer.from_str(definition).encode(text).ids
    assert np.frombuffer(ids, "<u4").tolist() == [*expected, 2]


def test_sample_token_counts_match_reference_tokenizer(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = to_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    assert_same_rows(
        queries.token_counts(spark, data_dir), reference_token_counts(docs)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    path = vocabulary_path(queries.COUNTING_VOCABULARY)
    counts_df = with_token_counts(made_up.make_edge_case_documents(spark), path)
    assert "Exchange" not in made_up.physical_plan(counts_df)
    actual = to_tuples(counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"))
    assert actual == reference_token_counts(made_up.EDGE_CASE_ROWS)
    assert with_token_counts(made_up.make_documents(spark, []), path).collect() == []
