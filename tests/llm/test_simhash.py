import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from perilscope import runtime
from perilscope.llm import queries, simhash
from perilscope.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from perilscope.runtime import stage
from tests.llm.support import (
    row_multiset,
    documents,
    capture_executed_plans,
    max_broadcast_row_count,
    edge_case_rows,
    measure_peak_memory,
    random_text,
    spy_on_calls,
)
from tests.support import session_settings, count_shuffled_records


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def brute_force_groups(fingerprints):
    """Map each fingerprint to its connected component using an all-pairs Hamming distance comparison."""
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 2:
            groups |= dict.fromkeys(
                groups[left] | groups[right], groups[left] | groups[right]
            )
    return groups


def reference_result(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups(value for _, value in fingerprints)
    min_id_by_group = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_group.setdefault(groups[value], doc_id)
    return (
        Counter(
            (doc_id, value, min_id_by_group.get(groups[value]))
            for doc_id, value in fingerprints
        ),
        groups,
    )


@pytest.mark.parametrize(
    "distance, segment_bits", [(0, 2), (1, 2), (2, 2), (2, 4), (3, 8), (5, 16), (2, 32)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        bit = rng.randrange(64)
        values.append(
            rng.choice(values)
            ^ 1 << bit
            ^ rng.choice([0, 1 << (bit ^ 1), 1 << rng.randrange(64)])
        )
    signed_values = sorted({value - (value >> 63 << 64) for value in values})
    expected = {
        pair
        for pair in combinations(signed_values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    }
    fingerprint_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    assert (
        set(row_multiset(find_similar_pairs(fingerprint_df, distance, segment_bits)))
        == expected
    )


def test_grid_cells_are_not_broadcast_even_for_small_input(spark):
    fingerprint_df = stage(spark.range(200).selectExpr("id AS fingerprint"))
    actual = set()
    plans = capture_executed_plans(
        spark,
        lambda: actual.update(row_multiset(find_similar_pairs(fingerprint_df, 2))),
    )
    assert "Join" in plans and "Broadcast" not in plans
    assert actual == {
        (left, right)
        for left, right in combinations(range(200), 2)
        if (left ^ right).bit_count() <= 2
    }


def make_fingerprint_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "fingerprint long")


def test_finds_isolated_pairs_regardless_of_which_bits_differ(spark):
    rng = random.Random(0)
    bit_masks = [0, *(2**bit for bit in range(63)), -(2**63)]
    value_mask_pairs = [
        (rng.randrange(-(2**63), 2**63), left ^ right)
        for left, right in combinations(bit_masks, 2)
    ]
    pairs = {tuple(sorted([value, value ^ mask])) for value, mask in value_mask_pairs}
    fingerprint_df = make_fingerprint_df(
        spark, [value for pair in pairs for value in pair]
    )
    assert set(row_multiset(find_similar_pairs(fingerprint_df, 2))) == pairs


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], set()),
        ([0], set()),
        ([None, None, 255, 255, 0, 0, 3, -1, 2**63 - 1], {(0, 3), (-1, 2**63 - 1)}),
    ],
)
def test_null_and_duplicate_fingerprints_produce_no_extra_pairs(
    spark, values, expected
):
    assert (
        set(row_multiset(find_similar_pairs(make_fingerprint_df(spark, values), 2)))
        == expected
    )


def test_isolated_fingerprints_are_not_replicated_across_grid_cells(spark):
    rng = random.Random(0)
    values = [4, 7, *(rng.randrange(-(2**63), 2**63) for _ in range(5000))]
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        pairs = find_similar_pairs(make_fingerprint_df(spark, values), 2)
        assert set(row_multiset(pairs)) == {(4, 7)}
    assert (
        len(values)
        < count_shuffled_records(pairs._jdf.queryExecution().executedPlan())
        < 12 * len(values)
    )


def test_long_text_is_fully_fingerprinted_with_bounded_memory():
    text = f"{random_text(0, 300_000)}{' ' * 150_000}{'W' * 150_000}\x1c\n{random_text(1, 50)}"
    encoded, fingerprints = text.encode(), []
    assert (
        measure_peak_memory(
            lambda: fingerprints.append(simhash.fingerprint(encoded, 3))
        )
        < 8 * 2**20
    )
    assert fingerprints[0] % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("length", range(65_532, 65_540))
def test_shingles_can_span_chunk_boundaries(length):
    text = f"{'A' * length} é b c"
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_query_matches_brute_force(spark, data_dir):
    expected, _ = reference_result(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    actual = row_multiset(
        queries.near_duplicate_groups(spark, data_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )


def test_edge_case_rows_and_transitive_duplicates_match_brute_force(
    spark, without_broadcasts
):
    words = random_text(1, 3200).split()
    rows = [
        *edge_case_rows(),
        (None, "NO  id"),
        *((900 - i, " ".join(words[i : i + 3000])) for i in range(120)),
    ]
    docs = documents(spark, rows)
    expected, groups = reference_result(rows)
    assert any(
        (left ^ right).bit_count() > 2
        for left, right in combinations(max(groups.values(), key=len), 2)
    )
    grouped_rows = group_near_duplicates(docs).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped_rows
    )
    assert actual == expected

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    representatives = Counter(
        (row.doc_id, groups[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    )
    assert representatives == Counter(
        {(component_id, groups[value]) for _, value, component_id in expected}
    )


def test_only_fingerprints_of_dropped_rows_are_joined_back(spark, monkeypatch):
    join_calls = spy_on_calls(monkeypatch, simhash, "lookup_join")
    groups = group_near_duplicates(
        documents(spark, [(i, random_text(i % 200, 30)) for i in range(203)])
    )
    assert row_multiset(groups, "doc_id", "component_id", "kept") == Counter(
        (i, i % 200, i < 200) for i in range(203)
    )
    assert [call.arguments[1].count() for call in join_calls] == [0, 3]


def test_fingerprint_groups_are_not_broadcast_in_component_join(spark):
    docs = documents(spark, [(i, random_text(i, 30)) for i in range(50)])
    plans = capture_executed_plans(spark, lambda: group_near_duplicates(docs))
    join_strategies = re.findall(
        r"(\w+Join).*\nLeft keys \[1\]: \[fingerprint#.*\n.*\nJoin type: Inner", plans
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_drops_many_duplicates_without_broadcasting_their_keys(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_FILTER_WORDS", 1024)
    docs = stage(
        spark.range(540_000).selectExpr("id AS doc_id", "string(id % 270000) AS text")
    )
    stats = []

    def deduplicate():
        deduplicated_df = drop_near_duplicates(docs, max_distance=0)
        stats.extend(
            deduplicated_df.selectExpr(
                "count(*)", "count(DISTINCT doc_id)", "max(doc_id)"
            ).first()
        )

    assert max_broadcast_row_count(spark, deduplicate) <= 1024
    assert stats == [270_000, 270_000, 269_999]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
