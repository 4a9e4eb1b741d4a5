"""End-to-end tests for the corpus CLI, including saving and loading models between commands."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from roadlake.llm import cli
from roadlake.llm.language_id import LanguageModel
from roadlake.llm.quality import learn_quality, score_quality
from tests.llm.corpora import (
    HARD_SYLLABLES,
    SOFT_SYLLABLES,
    collect_row_counts,
    generate_text,
    table,
    get_tokenizer_path,
)

CLEAN_DOCS = [
    (
        n,
        generate_text(n, 100, HARD_SYLLABLES if n % 2 else SOFT_SYLLABLES),
        "sh"[n % 2],
        "ab"[n % 2],
    )
    for n in range(20)
]
EXACT_DUPLICATE = (20, CLEAN_DOCS[0][1].replace(" ", "\n"), None, "c")
NEAR_DUPLICATE = (21, f" {CLEAN_DOCS[2][1]}", None, "c")


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a runner that executes a CLI command and reads its output. @ expands to the directory containing `docs`."""
    table(
        spark, [*CLEAN_DOCS, EXACT_DUPLICATE, NEAR_DUPLICATE], ["lang", "source"]
    ).write.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line: str, output_path: str = "out"):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return spark.read.parquet(f"{tmp_path}/{output_path}")

    return run_command


def ids(df) -> list[int]:
    return sorted(row.doc_id for row in df.collect())


def test_chained_filter_commands(command):
    command("learn-languages @docs @model", "model")
    assert ids(
        command("keep-languages @docs @soft --model @model --only s", "soft")
    ) == [*range(0, 21, 2), 21]
    assert ids(command("drop-copies @soft @distinct", "distinct")) == [
        *range(0, 20, 2),
        21,
    ]
    assert ids(command("drop-near-copies @distinct @out")) == [*range(0, 20, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        command("keep-languages @docs @out --model @model")


@pytest.mark.parametrize("dictionaries", [{"z": b"\xff\x00", "a": b" word "}, {}])
def test_saved_language_model_preserves_tie_break_order(spark, tmp_path, dictionaries):
    LanguageModel(dictionaries).save(spark, f"{tmp_path}/model")
    assert list(
        LanguageModel.load(spark, f"{tmp_path}/model").dictionaries.items()
    ) == list(dictionaries.items())


def test_follow_copies_resumes_from_checkpoint(command, tmp_path):
    assert ids(command("follow-copies @docs @out", "out/verdicts").filter("hit")) == [
        20
    ]
    pq.write_table(
        pa.table({"doc_id": [30, 31], "text": [CLEAN_DOCS[5][1], "new"]}),
        tmp_path / "docs/more.parquet",
    )
    assert ids(command("follow-copies @docs @out", "out/verdicts").filter("hit")) == [
        20,
        30,
    ]


def test_saved_quality_model_matches_in_memory_model(spark, command, tmp_path):
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    labels_df = spark.range(20).selectExpr("id doc_id", "id % 2 label")
    labels_df.write.parquet(f"{tmp_path}/labels")
    command("learn-quality @docs @model --labels @labels", "model")
    scores_df = command("score-quality @docs @out --model @model")
    assert collect_row_counts(scores_df) == collect_row_counts(
        score_quality(docs_df, learn_quality(docs_df, labels_df))
    )


def test_score_likelihood_and_count_tokens(command, tmp_path):
    assert collect_row_counts(
        command("score-likelihood @docs @out --learn-where source='a'"), "train_tokens"
    ) == {(1010,): 22}
    (tmp_path / "pieces.txt").write_text("q\n")
    counts_df = command("count-tokens @docs @counts --vocabulary @pieces.txt", "counts")
    assert collect_row_counts(counts_df, "n_words", "n_unknown") == {(100, 100): 22}


def test_mixed_corpus_is_written_as_shards(command, tmp_path):
    mixed_df = command(
        "mix @docs @mixed --weights a=1 --volume 9 --max-copies 3", "mixed"
    )
    assert ids(mixed_df) == sorted([*range(0, 20, 2)] * 3)
    options = f"--tokenizer {get_tokenizer_path('byte_bpe_50k.json')} --end-id 50256 --length 1024 --id-bytes 2"
    manifest = command(f"shard @mixed @out {options}", "out/manifest").collect()
    assert Counter(doc_id for row in manifest for doc_id in row.doc_ids) == Counter(
        ids(mixed_df)
    )
    shard = np.load(tmp_path / "out/shard-000000.npy")
    assert (shard.shape, shard.dtype) == ((len(manifest), 1024), np.uint16)


def test_search(command, tmp_path):
    pq.write_table(
        pa.table({"vec_id": [1, 2], "embedding": [[1.0, 0.0], [0.5, 0.5]]}),
        tmp_path / "all.parquet",
    )
    pq.write_table(
        pa.table({"vec_id": [9], "embedding": [[0.0, 1.0]]}), tmp_path / "asked.parquet"
    )
    assert collect_row_counts(
        command("search @all.parquet @out --queries @asked.parquet -k 1 --scale 10")
    ) == {(9, 1, 2, 50): 1}
