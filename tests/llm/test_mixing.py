"""Test source mixing against a reference allocation and a full sort of each stratum."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, when

from roadlake.llm.mixing import draw_mix, named_weights
from roadlake.llm.queries import source_mix, standard_mix
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_row_counts,
    generate_text,
    table,
    split_words,
)


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def assert_valid_allocation(actual, rows) -> None:
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in actual) == Counter(
        doc_sizes
    )
    sizes = {
        source: sum(size for _, src, size in doc_sizes if src == source)
        for source in {row[1] for row in doc_sizes}
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_query_meets_targets_using_only_builtin_functions(spark, samples):
    rows = (
        spark.read.parquet(str(samples / "sf0.01/documents.parquet"))
        .select("doc_id", "text", "source")
        .collect()
    )
    mix_df = source_mix(spark, str(samples / "sf0.01"))
    actual = mix_df.collect()
    assert_valid_allocation(actual, rows)
    assert sum(row.taken for row in actual) == pytest.approx(
        1.5 * sum(row.size for row in actual), rel=0.005
    )
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
        if node in get_physical_plan(mix_df)
    ]


def test_mix_handles_edge_cases_and_is_deterministic(spark):
    sources = ["hot", "Zed", "hot", None, "", "hot", "\U0001f697", "～"]
    rows = [(n, generate_text(n, 1 + n * 13 % 200), sources[n % 8]) for n in range(800)]
    rows += [*((*row, "odd") for row in EDGE_CASE_DOCS), (7000, None, "wordless")]
    docs_df = table(spark, rows, ["source"])
    mix = standard_mix(docs_df)
    actual = mix.allocation().collect()
    assert_valid_allocation(actual, rows)
    rerun = standard_mix(table(spark, reversed(rows), ["source"], parts=5))
    assert collect_row_counts(rerun.allocation()) == Counter(map(tuple, actual))

    sampled_df = mix.documents()
    assert sampled_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row.doc_id, row.size) for row in actual for _ in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, len(split_words(row.text))) for row in sampled_df.collect()
        )
        == expected
    )


def test_samples_fixed_quota_per_stratum_by_lowest_odds_ratio(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id < 5000, 'a', 'b') AS source"
    )
    priority = when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    size = when(col("doc_id") % 3 == 0, 100).otherwise(10)
    mix = draw_mix(
        docs_df,
        named_weights({"a": 1}),
        volume=1.1,
        max_copies=3,
        size=size,
        priority=priority,
        seed=5,
    )
    copies = {row.doc_id: row.copies for row in mix.allocation().collect()}
    assert {copies[n] for n in range(5000)} == {1, 2} and {
        copies[n] for n in range(5000, 6000)
    } == {0}

    strata = defaultdict(list)
    for unit in mix.units.where("group.source = 'a'").collect():
        strata[unit.size].append(unit)
    for units in strata.values():
        sampled_ids = {unit.doc_id for unit in units if copies[unit.doc_id] == 2}
        scale = len(sampled_ids) / sum(unit.priority for unit in units)
        assert len(sampled_ids) == pytest.approx(0.32 * len(units), abs=6)
        ratios = {
            u.doc_id: u.chance
            / (1 - u.chance)
            / (u.priority * scale / (1 - u.priority * scale))
            for u in units
        }
        assert sampled_ids == set(sorted(ratios, key=ratios.get)[: len(sampled_ids)])
        assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) / len(
            sampled_ids
        ) == pytest.approx(0.75, abs=0.05)


def test_empty_input_returns_no_rows(spark):
    mix = standard_mix(table(spark, [], ["source"]))
    assert mix.allocation().collect() == mix.documents().collect() == []
