import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundspark.llm import queries
from fundspark.llm.decontamination import build_contamination_report, drop_contaminated
from fundspark.llm.string_tiling import greedy_string_tiling
from fundspark.llm.text import hash_tokens
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_df,
    prose,
    extract_reference_terms,
)
from tests.support import assert_rows, read_raw


def reference_greedy_tiling(pattern, text, min_match):
    """Compute tiles by brute force, repeatedly taking the longest match of unmarked tokens."""
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_start, text_start):
        pairs = enumerate(
            zip([*pattern[pattern_start:], None], [*text[text_start:], None])
        )
        return next(
            offset for offset, (left, right) in pairs if left is None or left != right
        )

    while True:
        matches = [
            (p, t, match_length(p, t))
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        pattern_start, text_start, size = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if size < min_match:
            return tiles
        tiles.append((pattern_start, text_start, size))
        pattern[pattern_start : pattern_start + size] = text[
            text_start : text_start + size
        ] = [None] * size


def make_benchmark(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=14), st.text("abc", max_size=20), st.integers(1, 4))
def test_greedy_tiling_matches_reference(pattern, text, min_match):
    tiles = greedy_string_tiling(hash_tokens(pattern), hash_tokens(text), min_match)
    assert tiles == reference_greedy_tiling(pattern, text, min_match)


def test_text_token_matches_at_most_one_item_token():
    item = np.array([1, 2, 1, 2], np.uint64)
    text = np.array([1, 2], np.uint64)
    assert greedy_string_tiling(item, text, 2) == [(0, 0, 2)]


def test_flags_documents_containing_benchmark_items(spark, small_dir):
    items = [
        " ".join(extract_reference_terms(row["text"]))
        for row in read_raw(small_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(extract_reference_terms(row["text"]))
        for row in read_raw(small_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    report = queries.benchmark_leaks(spark, small_dir)
    assert_rows(report.select("doc_id", "contaminated"), expected)


def test_handles_reordered_partial_and_edge_case_rows(spark, either_scale):
    words = prose(1, 20).split()
    other_item = prose(2, 12)
    item = " ".join(words)
    quarters = [" ".join(words[i : i + 5]) for i in range(0, 20, 5)]
    items = [
        (8, item),
        (3, f"{item}!"),
        (5, other_item),
        (6, None),
        (7, "w1 w2"),
        (None, ""),
    ]
    cases = {
        1: (f"{prose(3, 40_000)} {item}", 3, 1.0, 1),
        2: (", so. ".join(reversed(quarters)).upper(), 3, 1.0, 1),
        3: (f"{quarters[2]} and {quarters[0]}", 3, 0.5, 1),
        4: (f"{other_item} {item}", 3, 1.0, 2),
        5: (f"{quarters[0]} " * 9, None, 0.0, 0),
        6: (" ".join(reversed(words)), None, 0.0, 0),
        7: ("w1 w2", None, 0.0, 0),
        8: ("", None, 0.0, 0),
        9: (None, None, 0.0, 0),
        None: (other_item, 5, 1.0, 1),
    }
    ids = [*cases, 2]
    df = make_documents(spark, [(doc_id, cases[doc_id][0]) for doc_id in ids])
    expected = [(doc_id, cases[doc_id][2] > 0, *cases[doc_id][1:]) for doc_id in ids]
    assert_rows(build_contamination_report(df, make_benchmark(spark, items)), expected)


def test_boilerplate_counts_towards_coverage_but_is_not_flagged_alone(spark):
    boilerplate = "which of the following is true"
    benchmark_df = make_benchmark(
        spark, [(i, f"{boilerplate} {prose(i, 12)}") for i in range(30)]
    )
    df = make_documents(
        spark, [(1, boilerplate), (2, f"{prose(7, 4)} {boilerplate}"), (3, prose(7, 4))]
    )
    clean_df = drop_contaminated(df, benchmark_df)
    assert clean_df.columns == df.columns
    assert_rows(clean_df.select("doc_id"), [(1,), (3,)])
    assert_extra_columns_preserved(clean_df)


def test_handles_scripts_without_spaces_or_with_vowel_signs(spark):
    chinese = "下列哪个选项是正确的答案"
    hindi = "किला कमल मिला नदी"
    same_consonants = "कुली कमल माली नदा"
    df = make_documents(
        spark, [(1, f"他问我{chinese}然后走了"), (2, same_consonants), (3, hindi)]
    )
    report = build_contamination_report(
        df, make_benchmark(spark, [(7, chinese), (8, hindi)])
    )
    assert_rows(report.select("doc_id", "item_id"), [(1, 7), (2, None), (3, 8)])


def test_drop_contaminated_keeps_clean_rows_with_same_id(spark, either_scale):
    item, clean_text = prose(1, 20), prose(2, 20)
    clean_rows = [(1, clean_text), (1, clean_text), (None, clean_text), (None, None)]
    df = make_documents(spark, [(1, item), (None, item), *clean_rows])
    clean_df = drop_contaminated(df, make_benchmark(spark, [(1, item)]))
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_inputs(spark):
    rows = [(1, prose(1, 9))]
    assert build_contamination_report(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, rows), make_benchmark(spark, [])
        ).count()
        == 1
    )
