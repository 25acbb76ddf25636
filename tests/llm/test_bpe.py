import os
import random
import string
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundspark.llm import bpe, queries
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_df,
    prose,
)
from tests.support import assert_rows, executed_plan, read_raw


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_token_round_trip_matches_tokenizers_library(spark, small_dir, tokenizer):
    expected = []
    for row in read_raw(small_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    result = queries.token_round_trip(spark, small_dir)
    assert_rows(result, expected)
    plan = executed_plan(result)
    assert "Exchange" not in plan and plan.count("encode_batches(") == 1


FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "aa",
    "a",
    "007",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.text(st.characters(categories="LMNPSZ"))
        )
    )
)
def test_encoding_matches_reference_and_round_trips(
    vocabulary, tokenizer, fragment_lists
):
    texts = ["".join(fragments) for fragments in fragment_lists]
    ids = bpe.encode_texts(texts, vocabulary)
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert bpe.decode_ids(ids, vocabulary) == texts


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_word_boundaries_match_reference_for_each_code_point(
    vocabulary, tokenizer, plane
):
    code_points = (
        cp for cp in range(plane << 16, plane + 1 << 16) if not 0xD800 <= cp < 0xE000
    )
    text = "".join(f"a{chr(cp)}1{chr(cp)}." for cp in code_points)
    spans = (span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text))
    assert vocabulary.split_words(text) == [text[start:end] for start, end in spans]


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, "的一是不了人我在有他", "ACGT"]
)
def test_encodes_long_text_without_spaces(vocabulary, tokenizer, letters):
    text = "".join(random.Random(0).choices(letters, k=100_000))
    assert bpe.encode_texts([text], vocabulary).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_handles_edge_case_rows(spark, vocabulary, tokenizer):
    long_word = "".join(random.Random(0).choices(string.ascii_lowercase, k=5000))
    texts = [
        None,
        "",
        "\0",
        "😀 中文",
        "=" * 100_001,
        long_word,
        prose(1, 400_000),
        "a",
        "a",
    ]
    df = make_documents(spark, [(None, text) for text in texts]).coalesce(1)
    encoded_df = bpe.tokenize(df.withColumn("n_tokens", df.text), vocabulary)
    expected_ids = [tokenizer.encode(text or "").ids for text in texts]
    result = encoded_df.select(
        "token_ids", "n_tokens", bpe.decode("token_ids", vocabulary)
    )
    assert_rows(
        result, [(ids, len(ids), text or "") for ids, text in zip(expected_ids, texts)]
    )
    assert_extra_columns_preserved(encoded_df)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, tokenizer
):
    truncated_ids = tokenizer.encode("a😀").ids[:-1]
    df = make_df(
        spark,
        [(truncated_ids,), ([64, None, -1, 10**6, 65],), (None,)],
        ids=pa.list_(pa.int64()),
    )
    expected = [(tokenizer.decode(truncated_ids),), ("ab",), ("",)]
    assert_rows(df.select(bpe.decode("ids", vocabulary)), expected)


def test_handles_empty_input(spark, vocabulary):
    assert bpe.tokenize(make_documents(spark, []), vocabulary).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
