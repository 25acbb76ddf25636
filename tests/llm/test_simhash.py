import random
import re

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fundspark.llm import queries
from fundspark.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    replace_random_words,
    make_df,
    prose,
)
from tests.support import assert_rows, executed_plan, read_raw, recorded_plans


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(rows, max_distance=3):
    """Label each (ID, unsigned fingerprint) row with its component's minimum ID, by brute force."""
    unvisited, component_ids = {fingerprint for _, fingerprint in rows}, {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        member_set = set(members)
        ids = [
            doc_id
            for doc_id, fingerprint in rows
            if fingerprint in member_set and doc_id is not None
        ]
        component_ids |= dict.fromkeys(members, min(ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in rows
    ]


def to_signed_fingerprints(rows):
    return [
        (doc_id, fingerprint - (fingerprint >> 63 << 64), *rest)
        for doc_id, fingerprint, *rest in rows
    ]


def test_near_duplicates_matches_brute_force_reference(spark, small_dir):
    rows = read_raw(small_dir, "documents")
    groups = reference_connected_components(
        [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_rows(queries.near_duplicates(spark, small_dir), expected)


def test_edge_case_rows_match_reference(spark):
    long_text = prose(1, 20_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "a B",
        "É b c",
        "é b c",
        "a\xa0b\x0bc d",
        "x " * 9,
    ]
    rows = [
        *enumerate([*texts, long_text, replace_random_words(long_text, 1)]),
        (3, "One"),
        (3, "else"),
        (-7, "a b"),
    ]
    rows += [(None, "one"), (None, "without an id")]
    expected = reference_connected_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert_rows(
        find_near_duplicate_groups(make_documents(spark, rows)),
        to_signed_fingerprints(expected),
    )


@pytest.mark.parametrize(
    ("max_distance", "max_group"), [(3, 256), (1, 2048), (4, 2048)]
)
def test_skewed_segments_preserve_connected_components(
    spark, large_scale, max_distance, max_group
):
    rng = random.Random(0)

    def flip_random_bits(fingerprint, count, positions=range(64)):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, count))

    base_fingerprint = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(base_fingerprint, rng.randrange(3, 9), range(32, 64))
        for _ in range(300)
    ]
    fingerprints += [
        flip_random_bits(rng.choice(fingerprints), rng.randrange(6)) for _ in range(200)
    ]
    rows = list(enumerate(fingerprints))
    df = make_df(
        spark, to_signed_fingerprints(rows), doc_id=pa.int64(), bits=pa.int64()
    )
    df = df.selectExpr("doc_id", "bits AS fingerprint")
    result_df = group_fingerprints(df, max_distance=max_distance, max_group=max_group)
    assert_rows(
        result_df,
        to_signed_fingerprints(reference_connected_components(rows, max_distance)),
    )


def test_keeps_one_document_per_group(spark):
    text, other_text = prose(1, 3000), prose(2, 50)
    rows = [
        (5, text),
        (2, replace_random_words(text, 1)),
        (9, text),
        (7, other_text),
        (7, other_text),
        (None, text),
    ]
    df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_rows(deduped_df.select("doc_id"), [(2,), (7,), (None,)])
    assert_extra_columns_preserved(deduped_df)


def test_drops_duplicate_but_keeps_distinct_text_with_same_id(spark, large_scale):
    text, other_text = prose(1, 60), prose(2, 60)
    deduped_df = drop_near_duplicates(
        make_documents(spark, [(1, text), (2, text), (2, other_text), (2, other_text)])
    )
    assert executed_plan(deduped_df).count("Exchange hashpartitioning") == 2
    assert_rows(deduped_df.select("doc_id", "text"), [(1, text), (2, other_text)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_variants_and_duplicates_are_not_broadcast(spark):
    df = make_documents(
        spark, [(1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 60))]
    )
    with recorded_plans(spark) as plans:
        assert_rows(drop_near_duplicates(df).select("doc_id"), [(1,), (3,)])
    assert not re.search(r"BroadcastHashJoin \[(variant|value|key)#", "".join(plans))


def test_grouping_avoids_broadcast_exchange(spark):
    rows = [(1, 0b0), (2, 0b111), (3, 0b111111), (4, -1)]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    with recorded_plans(spark) as plans:
        groups_df = group_fingerprints(df).select("doc_id", "component_id")
        assert_rows(groups_df, [(1, 1), (2, 1), (3, 1), (4, 4)])
    assert "BroadcastExchange" not in "".join(plans)
