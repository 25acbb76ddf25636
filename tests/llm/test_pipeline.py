import pyarrow.parquet as pq

import corpus_pipeline
from fundspark.llm import bpe, queries
from fundspark.sources.folders import materialize
from tests.llm.corpus import assert_extra_columns_preserved, make_documents
from tests.support import assert_rows, read_raw, collect_rows


def load_good_texts(data_dir):
    """Yield long texts labelled high quality, with no benchmark items or shared long lines."""
    high_quality_ids = {
        row["doc_id"] for row in read_raw(data_dir, "labels") if row["quality"] == 1
    }
    excluded_passages = [row["text"] for row in read_raw(data_dir, "benchmark")]
    for row in read_raw(data_dir, "documents"):
        text = row["text"]
        if (
            row["doc_id"] in high_quality_ids
            and len(text) > 3000
            and not any(p in text for p in excluded_passages)
        ):
            excluded_passages += [line for line in text.splitlines() if len(line) > 150]
            yield text


def test_each_stage_removes_only_expected_rows(spark, small_dir):
    first, second, third, fourth, *_ = load_good_texts(small_dir)
    excerpt = " ".join(first.split()[20:90])
    benchmark_item = read_raw(small_dir, "benchmark")[0]["text"]
    low_quality_text = " | ".join(fourth.split())
    rows = [
        (1, first),
        (2, low_quality_text),
        (3, first.replace("\n", " ")),
        (4, f"{second}\n{excerpt}"),
    ]
    rows += [
        (5, f"{third}\n{benchmark_item}"),
        (6, excerpt),
        (1, first),
        (None, fourth),
    ]
    docs = make_documents(spark, rows).selectExpr(
        "*", "-1L AS n_chars", "'mine' AS n_removed"
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, small_dir))
        ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_rows(docs.select("doc_id")))
        )

    assert ids_by_stage == [
        [0, 1, 1, 3, 4, 5, 6],
        [0, 1, 4, 5, 6],
        [0, 1, 4, 5],
        [0, 1, 4],
        [0, 1, 4],
    ]
    decoded = bpe.decode("token_ids", queries.load_vocabulary())
    expected = [
        (first, -1, "mine"),
        (second, len(second), "mine"),
        (fourth, -1, "mine"),
    ]
    assert_rows(docs.select(decoded, "n_chars", "n_removed"), expected)
    assert docs.filter("NOT lossless").isEmpty()
    assert_extra_columns_preserved(docs)


def test_each_stage_handles_null_and_empty_texts(spark, tiny_dir):
    docs = make_documents(spark, [(1, None), (2, "")])
    counts = [
        len(collect_rows(stage(spark, docs, tiny_dir)))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[0] in (0, 2) and counts[1:] == [1, 2, 2, 2]


def test_handles_empty_inputs(spark, tiny_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
