"""Test that tasks retried after a partial failure produce the same results as a clean run."""

import random
from pathlib import Path

from pyspark import TaskContext

from tests.llm.support import make_documents, generate_prose
from tests.support import assert_rows, collect_tuples
from tickerloom.llm import token_shards
from tickerloom.llm.encoders import tokenizer_file
from tickerloom.llm.jaccard import jaccard_join
from tickerloom.llm.queries import BYTE_END_ID, BYTE_TOKENIZER
from tickerloom.llm.secret_scan import redact_secrets
from tickerloom.sources.scratch import Scratch


def inject_task_failure(df):
    """Fail each task's first attempt after one batch, then reverse each batch's rows on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch
                raise OSError("lost on purpose")
            yield batch[::-1]

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_row_ids_stay_consistent_when_intermediate_writes_are_retried(
    spark, monkeypatch
):
    original_table = Scratch.table
    monkeypatch.setattr(
        Scratch,
        "table",
        lambda scratch, df: original_table(scratch, inject_task_failure(df)),
    )
    page, other = (generate_prose(random.Random(seed), 80) for seed in range(2))
    # The credentials are fake.
    docs = make_documents(spark, [page, other, f"{page} user=ann pwd=s3same", page])
    assert_rows(
        jaccard_join(docs).drop("n_shingles"),
        [(0, 0, 2), (1, 1, 0), (2, 0, 2), (3, 0, 2)],
    )
    expected_texts = [page, other, f"{page} [REDACTED] [REDACTED]", page]
    assert_rows(redact_secrets(docs), list(enumerate(expected_texts)))


def test_retry_of_partial_shard_write_produces_identical_files(
    spark, tmp_path, monkeypatch
):
    docs = make_documents(
        spark, [generate_prose(random.Random(seed), 30 * seed) for seed in range(12)]
    )
    original_save = token_shards._save
    failure_marker = tmp_path / "casualty"

    def write_shards(name):
        output_dir = tmp_path / name
        tokenizer = tokenizer_file(BYTE_TOKENIZER)
        index = token_shards.write_token_shards(
            docs, tokenizer, BYTE_END_ID, str(output_dir), 64, 5000
        )
        files = {
            file.relative_to(output_dir): file.read_bytes()
            for file in output_dir.glob("shard-*/*")
        }
        return sorted(collect_tuples(index)), files

    def save_then_fail(*args):
        original_save(*args)
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("lost on purpose")

    baseline = write_shards("undisturbed")
    monkeypatch.setattr(token_shards, "_save", save_then_fail)
    assert write_shards("retried") == baseline
    assert failure_marker.exists()
