import subprocess
import sys
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle

from perilscope.llm import batches, queries
from perilscope.llm.language_id import identify_languages, train_language_identifier
from perilscope.llm.lm_scoring import score_texts, train_language_model
from perilscope.llm.piece_encoding import encode_and_decode
from perilscope.llm.simhash import fingerprint
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, session_settings


def test_chunks_are_bounded_and_split_on_text_boundaries():
    texts = ["", "abcd", "efgh", "ijkl", "m" * 50, "", "n"]
    chunks = [
        chunk.to_pylist()
        for chunk in batches.iter_text_chunks(
            [pa.array([], pa.string()), pa.array(texts)], 10
        )
    ]
    assert chunks == [["", "abcd", "efgh", "ijkl"], ["m" * 50], ["", "n"]]


def test_results_are_independent_of_arrow_batch_size(spark):
    docs_df = documents(
        spark,
        [
            (i, text, "ab"[i % 2])
            for i, text in enumerate(
                [*EDGE_CASE_TEXTS, random_text(0, 99), random_text(1, 99)]
            )
        ],
    )
    identifier = train_language_identifier(docs_df)
    model = train_language_model(docs_df)

    def collect_results():
        result_dfs = identify_languages(docs_df, identifier), score_texts(
            docs_df, model
        )
        return [
            df.collect()
            for df in (
                *result_dfs,
                encode_and_decode(docs_df, queries.SENTENCEPIECE_MODEL_FILE),
            )
        ]

    single_row_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
        "spark.sql.execution.arrow.useLargeVarTypes": True,
    }
    with session_settings(spark, single_row_conf):
        single_row_results = collect_results()
    for actual, expected in zip(single_row_results, collect_results(), strict=True):
        assert_same_rows(actual, expected)


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        encode_and_decode(docs_df, queries.SENTENCEPIECE_MODEL_FILE).first().decoded
        == "a\ufffdb"
    )


def test_pickled_task_runs_without_library_installed(tmp_path):
    task = partial(fingerprint, b"one two three four", 3)
    command = [
        sys.executable,
        "-E",
        "-c",
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)())",
    ]
    result = subprocess.run(
        command,
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert int(result.stdout) == task()
