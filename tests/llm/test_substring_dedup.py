import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundspark.llm import passage_automata, queries
from fundspark.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    replace_random_words,
    prose,
)
from tests.support import assert_rows, assert_same_rows, collect_rows, sql_result


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_dedup(rows, window_words):
    """Yield (doc_id, word count, removed word count, remaining words) for each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split(text)
        for i in range(len(words) - window_words + 1):
            first_doc_ids.setdefault(tuple(words[i : i + window_words]), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for i in range(len(words) - window_words + 1 if doc_id is not None else 0):
            if first_doc_ids[tuple(words[i : i + window_words])] < doc_id:
                removed_positions.update(range(i, i + window_words))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_dedup_matches_reference(spark, rows, window_words, **options):
    deduped_df = remove_repeated_passages(
        make_documents(spark, rows), window_words=window_words, **options
    )
    actual = collect_rows(deduped_df.select("doc_id", "n_words", "n_removed", "text"))
    assert_same_rows(
        [(*row, split(text)) for *row, text in actual],
        reference_dedup(rows, window_words),
    )


def test_repeated_passages_matches_reference_sql(spark, small_dir):
    _, expected = sql_result(queries.repeated_passages, small_dir)
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_rows(queries.repeated_passages(spark, small_dir), expected)


def test_edge_case_rows_match_reference(spark):
    passage = prose(1, 50)
    long_text = prose(2, 30_000)
    truncated = passage.rpartition(" ")[0]
    texts = [
        None,
        "",
        " \n",
        f"{passage} é {passage}",
        passage.replace(" ", "\t\r\n"),
        truncated,
        truncated,
    ]
    texts += [
        passage.upper(),
        f"x{passage}",
        f"a\xa0b {passage}\x0c😀",
        long_text,
        replace_random_words(long_text, 1, 40),
    ]
    texts += ["la " * 9000, "la " * 60]
    rows = [*enumerate(texts), (4, texts[4]), (4, f"other {passage}")]
    rows += [(None, passage), (-1, long_text[:900])]
    assert_dedup_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("window_words", [20, 1])
def test_splitting_skewed_shard_misses_no_duplicates(spark, large_scale, window_words):
    base_text = prose(1, 120)
    boilerplate = prose(2, 25)
    near_duplicates = [replace_random_words(base_text, seed, 3) for seed in range(120)]
    boilerplate_texts = [
        f"{prose(seed % 50, 6)} {boilerplate} {prose(seed % 70, 6)}"
        for seed in range(120)
    ]
    assert_dedup_matches_reference(
        spark,
        list(enumerate(near_duplicates + boilerplate_texts)),
        window_words,
        shard_words=600,
    )


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    df = make_documents(
        spark, [(1, " a b c  d "), (2, "x\ty\na b c z\n\nend"), (3, "b c d")]
    )
    deduped_df = remove_repeated_passages(
        df.withColumn("n_words", df.text), window_words=3
    )
    assert_rows(
        deduped_df.select(
            "doc_id", "text", "removed_spans.first", "removed_spans.end", "n_words"
        ),
        [
            (1, " a b c  d ", [], [], 4),
            (2, "x\ty\nz\n\nend", [2], [5], 7),
            (3, "", [0], [3], 3),
        ],
    )
    assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.lists(st.sampled_from(["a", "ab", "é"]), min_size=4), min_size=1),
    size=st.integers(1, 4),
    automaton_bytes=st.sampled_from([1, 10**6]),
)
def test_automata_find_exactly_the_repeated_windows(texts, size, automaton_bytes):
    seen, expected = set(), {}
    for excerpt_id, words in enumerate(texts):
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        expected |= {
            (excerpt_id, i): window in seen for i, window in enumerate(windows)
        }
        seen.update(windows)

    excerpts = [" ".join(words).encode() for words in texts]
    excerpt_ids = np.arange(len(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(passage_automata, "_AUTOMATON_BYTES", automaton_bytes)
        scan_results = passage_automata.scan_shard(
            excerpts, excerpt_ids, excerpt_ids >= 0, size
        ).to_pylist()
    assert expected == {
        (row["excerpt"], row["first"] + offset): row["text"] is None
        for row in scan_results
        for offset in range(row["windows"])
    }
