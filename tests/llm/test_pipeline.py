import re
from collections import Counter

import pytest

import corpus_pipeline
from perilscope.llm import queries
from perilscope.runtime import stage
from tests.llm.support import (
    row_multiset,
    documents,
    capture_executed_plans,
    max_broadcast_row_count,
    edge_case_rows,
    random_text,
)


def test_each_stage_removes_only_its_target_rows(spark):
    clean_rows = [(i, random_text(i, 300), "xx", "ab"[i % 2]) for i in range(10, 70)]
    long_text = random_text(1, 20_000)
    injected_rows = [
        (1, clean_rows[0][1].upper(), "xx", "a"),
        (2, long_text, "xx", "a"),
        (3, f"{long_text} ka", "xx", "b"),
        (4, "Это совсем другой язык, и его здесь никто не знает", None, "a"),
        (5, "12345", "xx", "a"),
    ]
    docs = documents(spark, [*clean_rows, *injected_rows])
    results = [docs]
    for _, step in corpus_pipeline.STAGES:
        results.append(stage(step(spark, results[-1], "unused")))

    id_counts = [
        Counter(row.doc_id for row in result.select("doc_id").collect())
        for result in results
    ]
    assert [
        set(before - after)
        for before, after in zip(id_counts[:3], id_counts[1:4], strict=True)
    ] == [{4, 5}, {1}, {3}]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert set(row_multiset(results[4])) <= set(row_multiset(results[3])) and set(
        id_counts[4].values()
    ) == {1, 2}
    assert id_counts[5] == id_counts[4]


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, step):
    docs = documents(
        spark,
        [
            (*row, (None, "xx")[i % 2], (None, "a", "b")[i % 3])
            for i, row in enumerate(edge_case_rows())
        ],
    )
    result = stage(step(spark, docs, "unused"))
    if name == "sentencepiece":
        assert row_multiset(result, "doc_id") == row_multiset(docs, "doc_id")
    else:
        assert set() < set(row_multiset(result)) < set(row_multiset(docs))
    empty_result = stage(step(spark, stage(docs.limit(0)), "unused"))
    assert (empty_result.dtypes, empty_result.count()) == (result.dtypes, 0)


def test_removes_near_duplicates_without_broadcasting_fingerprint_cells(spark):
    docs = stage(documents(spark, [(i, random_text(i % 200, 30)) for i in range(203)]))
    retained_ids = Counter()
    step = dict(corpus_pipeline.STAGES)["simhash_near_dedup"]
    plans = capture_executed_plans(
        spark,
        lambda: retained_ids.update(
            row_multiset(step(spark, docs, "unused"), "doc_id")
        ),
    )
    assert set(re.findall(r"(\w+Join).*\nLeft keys \[1\]: \[cell#", plans)) == {
        "SortMergeJoin"
    }
    assert retained_ids == Counter((i,) for i in range(200))


def test_mix_sources_broadcasts_sources_but_not_documents(spark):
    docs = stage(
        documents(
            spark, [(i, random_text(i, 30), None, "abc"[i % 3]) for i in range(600)]
        )
    )
    source_counts = Counter()
    step = dict(corpus_pipeline.STAGES)["mix_sources"]
    assert (
        max_broadcast_row_count(
            spark,
            lambda: source_counts.update(
                row_multiset(step(spark, docs, "unused"), "source")
            ),
        )
        == 3
    )
    assert source_counts == {("a",): 400, ("b",): 333, ("c",): 167}


def test_end_to_end_run_encodes_deduplicated_texts_unmodified(spark, data_dir):
    columns = "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    output_counts = row_multiset(corpus_pipeline.run(spark, data_dir), *columns)
    input_counts = row_multiset(queries.piece_digests(spark, data_dir), *columns)
    assert output_counts.keys() < input_counts.keys() and len(
        output_counts
    ) > 0.7 * len(input_counts)
    assert (
        len({row[2] for row in output_counts}) == len(output_counts)
        and max(output_counts.values()) == 2
    )
