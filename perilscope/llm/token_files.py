"""Tokenize a corpus into bit-packed files and read them back.

Tasks write files in the `bit_packing` format directly to shared storage, with unique file names per
task attempt. A Parquet manifest, committed by Spark, lists the files from successful attempts and
their offsets in the global token stream. Files missing from the manifest are not part of the dataset.
"""

import re
import string
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64
from tokenizers import Tokenizer

from perilscope.llm.batches import (
    SegmentEncoder,
    map_batches,
    iter_text_chunks,
    read_tokenizer_file,
)
from perilscope.llm.bit_packing import TokenFileReader, TokenFileWriter, get_bit_width
from perilscope.llm.documents import stage_with_row_ids, sanitized_text
from perilscope.runtime import repartition_for_compute, get_shuffle_partitions
from perilscope.sources import files

MAX_FILE_BYTES = 256 * 2**20
MAX_FILE_DOCUMENTS = 500_000

_MANIFEST_SCHEMA = "file string, documents long, tokens long, start long"
# Below this code point, Unicode normalization never composes two letters into one.
_END_OF_CYRILLIC = 0x530
_DOCUMENTS_PER_TASK = 2**14
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary_file: str,
    end_id: int,
    by_word: bool = False,
    file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Null ids sort last. Rows with duplicate ids are all
    written, ordered by text hash. An empty table produces an empty manifest.
    Texts are never truncated, and extra columns are ignored regardless of name.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        output_dir: Directory that does not exist yet, on storage accessible to both Spark and PyArrow.
        vocabulary_file: Tokenizer file for the `tokenizers` library.
        end_id: End-of-document token id.
        by_word: Encode each distinct word once, which is several times faster. Only valid for
            tokenizers that drop whitespace and never merge a letter with following punctuation.
        file_bytes: Target file size. A file is closed after the document that reaches it.
    """
    vocabulary = read_tokenizer_file(vocabulary_file)
    bit_width = get_bit_width(
        max(end_id, *Tokenizer.from_buffer(vocabulary).get_vocab().values()) + 1
    )
    files.create_dir(docs.sparkSession, output_dir)
    uri = files.as_uri(docs.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, make_text_encoder(vocabulary, by_word))
        for first_doc in documents:
            file_name = f"tokens-{uuid.uuid4().hex}.bin"
            fs, path = FileSystem.from_uri(f"{uri}/{file_name}")
            with fs.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                writer = TokenFileWriter(stream, bit_width)
                for doc_id, ids in chain([first_doc], documents):
                    writer.add(doc_id, np.append(ids, end_id))
                    if writer.size >= file_bytes or len(writer) >= MAX_FILE_DOCUMENTS:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "documents": [len(writer)],
                    "tokens": [writer.tokens],
                }
            )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    texts = texts.repartitionByRange(
        _choose_num_tasks(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    file_stats = stage_with_row_ids(
        map_batches(texts, write_partition, "file string, documents long, tokens long")
    )
    manifest = file_stats.selectExpr(
        "file",
        "documents",
        "tokens",
        "sum(tokens) OVER (ORDER BY row_id) - tokens AS start",
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest: one row per `file`, with its `documents` and `tokens` counts and `start` offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{files.escape_glob(input_dir)}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (offset in the global token stream) and `ids`.

    `ids` is an array or, with `as_bytes`, a binary value of little-endian unsigned 32-bit integers.
    """
    uri = files.as_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_input_file(uri, entry["file"]) as stream:
                yield from _iter_document_batches(
                    TokenFileReader(stream), entry["start"], as_bytes
                )

    manifest = repartition_for_compute(read_manifest(spark, input_dir), "file")
    return manifest.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
    )


def read_token_range(
    spark: SparkSession, input_dir: str, start: int, stop: int
) -> np.ndarray:
    """Read the token ids at offsets [`start`, `stop`) of the global stream, e.g. one training sequence."""
    entries = (
        read_manifest(spark, input_dir)
        .filter(f"start < {stop} AND start + tokens > {start}")
        .orderBy("start")
    )
    chunks = [np.zeros(0, "<u4")]
    for entry in entries.collect():
        with _open_input_file(files.as_uri(spark, input_dir), entry.file) as stream:
            chunks.append(
                TokenFileReader(stream).tokens(start - entry.start, stop - entry.start)
            )
    return np.concatenate(chunks)


def make_text_encoder(
    vocabulary: bytes, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids within a task. See `write_token_files` for `by_word`."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not by_word:
        return lambda texts: pa.array(
            map(encode, texts.to_pylist()), pa.list_(pa.int32())
        )

    normalization_map = _build_normalization_map(tokenizer)
    tokenize_word = tokenizer.model.tokenize
    match_plain_word = re.compile(
        f"[ \n]?[{''.join(map(chr, normalization_map))}]+"
    ).fullmatch

    def encode_segment(segment: str) -> list[int]:
        # Fast path: preprocessing costs more than the BPE merges, so pass plain words directly to the model.
        if match_plain_word(segment):
            return [
                token.id
                for token in tokenize_word(
                    segment.lstrip().translate(normalization_map)
                )
            ]
        return encode(segment)

    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \t\n\r")] = True
    can_split[
        np.ix_(
            list(string.ascii_letters.encode()),
            list(_punctuation_not_in_added_tokens(tokenizer)),
        )
    ] = True
    return SegmentEncoder(can_split, encode_segment)


def _choose_num_tasks(docs: DataFrame) -> int:
    """Prefer large tasks, since each encodes its own distinct words, while keeping every core busy."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(docs), max(cores, docs.count() // _DOCUMENTS_PER_TASK)
    )


def _open_input_file(dir_uri: str, file_name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{dir_uri}/{file_name}")
    return fs.open_input_file(path)


def _iter_document_batches(
    reader: TokenFileReader, file_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        np.diff(reader.first_tokens[:-1] // _TOKENS_PER_BATCH, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
        rows = [
            reader.document(doc_index).view("<i4") for doc_index in range(start, stop)
        ]
        ids = [row.tobytes() for row in rows] if as_bytes else rows
        offsets = file_offset + reader.first_tokens[start:stop]
        yield pa.record_batch(
            {"doc_id": reader.doc_ids[start:stop], "start": offsets, "ids": ids}
        )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encode: Callable
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        rows = chain.from_iterable(map(encode, iter_text_chunks([batch["text"]])))
        yield from zip(
            batch["doc_id"].to_pylist(),
            (row.values.to_numpy() for row in rows),
            strict=True,
        )


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map code points to their normalized, pre-tokenized form, for letters that yield exactly one piece."""
    letters = filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC)))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pieces_by_code_point = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))
        for letter in letters
    }
    return {
        code_point: pieces[0][0]
        for code_point, pieces in pieces_by_code_point.items()
        if len(pieces) == 1
    }


def _punctuation_not_in_added_tokens(tokenizer: Tokenizer) -> set[int]:
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return set(string.punctuation.encode()) - set(added_chars.encode())
