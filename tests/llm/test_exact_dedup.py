"""Test streaming deduplication against a group-by-text reference, including restarts and hash collisions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from roadlake.llm.documents import filter_kept_documents, single_spaced
from roadlake.llm.exact_dedup import Deduplicator, exact_duplicates
from roadlake.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import EDGE_CASE_DOCS, collect_row_counts, least, table


def normalized(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def assert_duplicate_groups(actual, rows) -> None:
    ids_by_text = {
        text: [n for n, raw in rows if normalized(raw) == text]
        for text in {normalized(text) for _, text in rows}
    }
    expected = Counter(
        (n, least(ids_by_text[normalized(text)]), len(ids_by_text[normalized(text)]))
        for n, text in rows
    )
    assert (
        Counter((row.doc_id, row.keep_id, row.group_size) for row in actual) == expected
    )
    assert Counter(row.doc_id for row in actual if row.kept) == Counter(
        map(least, ids_by_text.values())
    )


def deliver(folder, name: str, rows) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), ["doc_id", "text"]),
        folder / f"{name}.parquet",
    )


def test_collapses_whitespace_runs_to_single_space(spark):
    texts = [
        "".join(chars)
        for chars in product("a \t\n\x0b\x0c\r\x1c\x85\xa0\u2003", repeat=4)
    ]
    actual_df = table(spark, enumerate(texts)).select("doc_id", single_spaced())
    assert dict(actual_df.collect()) == dict(enumerate(map(normalized, texts)))


def test_deduplicates_edge_cases_and_large_duplicate_group(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "Two WORDS"),
        (2, " one"),
        *((500 - n, f"copy{' ' * (1 + n % 3)}cat") for n in range(300)),
    ]
    docs_df = table(spark, rows)
    groups_df = exact_duplicates(docs_df)
    actual = groups_df.collect()
    assert_duplicate_groups(actual, rows)
    assert {row.digest for row in actual} == {
        hashlib.sha256(normalized(text).encode()).hexdigest() for _, text in rows
    }

    deduplicated_df = filter_kept_documents(docs_df, groups_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (row.doc_id,) for row in actual if row.kept
    )


def test_state_survives_restart_and_hash_collisions_lose_no_documents(spark, tmp_path):
    source_dir = tmp_path / "new documents"
    batch1 = [(5, "aa"), (6, "bb"), (7, "c")]
    batch2 = [(8, "aa"), (9, "bb")]
    batch3 = [(1, "bb"), (2, "aa"), (3, "dd")]

    def run_new_job() -> Deduplicator:
        job = Deduplicator(
            spark,
            str(source_dir),
            str(tmp_path / "job"),
            digest=lambda text: length(text).cast("string"),
        )
        job.run(options={"maxFilesPerTrigger": "1"})
        return job

    deliver(source_dir, "first", batch1)
    assert_duplicate_groups(run_new_job().groups().collect(), batch1)
    deliver(source_dir, "second", batch2)
    deliver(source_dir, "third", batch3)
    job = run_new_job()
    assert_duplicate_groups(job.groups().collect(), [*batch1, *batch2, *batch3])
    results_by_id = {
        row.doc_id: (row.first_id, row.hit, row.variant)
        for row in job.verdicts().collect()
    }
    assert [results_by_id[n] for n in (5, 2, 1, 7)] == [
        (5, False, ""),
        (5, True, ""),
        (5, True, "=bb"),
        (7, False, ""),
    ]
    assert list((tmp_path / "job/checkpoints/state/state").rglob("*.changelog"))


def test_hash_match_raises_when_original_text_is_missing(spark, tmp_path):
    job = Deduplicator(spark, str(tmp_path / "source"), str(tmp_path / "job"))
    deliver(tmp_path / "source", "first", [(1, "same")])
    job.run()
    (tmp_path / "source/first.parquet").unlink()
    deliver(tmp_path / "source", "second", [(2, "same")])
    with pytest.raises(StreamingQueryException, match="cannot read both texts"):
        job.run()


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(table(spark, [])).collect() == []


def test_respects_filter_on_parquet_source(spark, tmp_path):
    deliver(tmp_path, "all", [(1, "a"), (2, "a"), (3, "a")])
    filtered_df = spark.read.parquet(str(tmp_path)).filter("doc_id > 1")
    assert_duplicate_groups(
        exact_duplicates(filtered_df).collect(), [(2, "a"), (3, "a")]
    )


def test_query_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_same_table(
        exact_duplicate_groups(spark, str(data_dir)),
        run_sql(data_dir, EXACT_DUPLICATE_GROUPS_SQL),
    )
