"""Backtracking encoder for SentencePiece BPE models.

A sequence of pieces is a valid encoding if and only if every adjacent pair is the encoding of its own
text. The encoder therefore takes the longest piece compatible with the previous one and backtracks at
dead ends. At most one valid sequence ends at any position, so failed positions are never retried
and the running time is linear in the text length.
"""

from collections import defaultdict
from itertools import pairwise
from sys import intern

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from perilscope.llm.batches import SegmentEncoder, map_texts, read_tokenizer_file

# sentencepiece uses well over 100 bytes per id when decoding, so decode in chunks of about this size.
IDS_PER_DECODE = 2**15

_SPACE_MARK = "▁"
_MISSING_PIECE_SCORE = float("-inf")
_CHUNK_BYTES = 2**20
_CACHED_PAIRS = 2**19
_PROBED_PIECES = 2000
_PROBED_CHARACTERS = 0xD800


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each text to the same ids as the sentencepiece library, then decode them back to text.

    Requires no shuffle. BOS and EOS ids are not added.

    Returns:
        Exactly one row per input row, regardless of its id: `doc_id`, `ids` and `decoded`.
        A null or empty text has no ids and decodes to an empty string. Tied merges are applied
        leftmost first. Texts are never truncated, and extra columns are ignored regardless of name.

    Raises:
        ValueError: The model is not a plain BPE model with byte fallback.
    """
    model = read_tokenizer_file(model_file)
    SentencePieceCodec(model).check_model()
    result = map_texts(
        lambda: SentencePieceCodec(model).round_trip,
        "struct<ids: array<int>, decoded: string>",
        _CHUNK_BYTES,
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class SentencePieceCodec:
    """Per-task encoder and decoder. Delegates model loading, normalisation and decoding to sentencepiece."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._ids = {
            intern(processor.id_to_piece(i).replace(_SPACE_MARK, " ")): i
            for i in range(len(processor))
            if not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._opens_character = np.isin(
            np.arange(len(processor)), self._byte_ids[0x80:0xC0], invert=True
        )
        self._splitter = BacktrackingEncoder(
            {piece: processor.get_score(i) for piece, i in self._ids.items()}
        )
        self._encode = SegmentEncoder(self._unspanned_byte_pairs(), self._segment_ids)
        # The sentencepiece normaliser is slow, so bypass it for the many models that only add a leading space.
        probe = f"  {''.join(map(chr, range(_PROBED_CHARACTERS)))}  "
        only_adds_space = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        self._normalize = (
            (lambda text: text and f" {text}")
            if only_adds_space
            else processor.normalize
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        normalized = [self._normalize(text).replace(_SPACE_MARK, " ") for text in texts]
        return self._encode(pa.array(normalized, pa.large_string()))

    def decode(self, ids: np.ndarray) -> str:
        """Decode one sequence of ids in chunks, splitting only at character boundaries."""
        first_chunk, *other_chunks = np.split(
            ids,
            np.flatnonzero(self._opens_character[ids])[IDS_PER_DECODE::IDS_PER_DECODE],
        )
        # sentencepiece strips a leading space, so prefix later chunks with "." and remove it after decoding.
        decoded_rest = (
            self._library.decode([self._byte_ids[ord(".")], *chunk.tolist()])[1:]
            for chunk in other_chunks
        )
        return "".join([self._library.decode(first_chunk.tolist()), *decoded_rest])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the `ids` of each text and the text `decoded` from them."""
        ids = self.encode(texts.to_pylist())
        decoded = [self.decode(row.values.to_numpy()) for row in ids]
        return pa.StructArray.from_arrays(
            [ids, pa.array(decoded, pa.string())], ["ids", "decoded"]
        )

    def check_model(self) -> None:
        """Reject unsupported models by comparing this encoder with sentencepiece on the first vocabulary pieces."""
        probe = "".join(list(self._ids)[:_PROBED_PIECES])
        if self._library.unk_id() in self._byte_ids or self.encode([probe])[
            0
        ].as_py() != self._library.encode(probe):
            raise ValueError(
                "Only BPE models with byte fallback and without user-defined pieces are supported"
            )

    def _segment_ids(self, segment: str) -> list[int]:
        ids, get_id = [], self._ids.get
        for piece in self._splitter.split(segment):
            if (piece_id := get_id(piece)) is not None:
                ids.append(piece_id)
            else:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
        return ids

    def _unspanned_byte_pairs(self) -> np.ndarray:
        """Return a mask of safe split points: byte pairs that occur in no piece or character, so no merge crosses them."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split


class BacktrackingEncoder:
    """Splits text into the pieces that BPE merging by `scores` would produce. Each unknown character is its own piece."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._matcher = ahocorasick.Automaton()
        # Single characters are the default match, so add them only if the automaton would otherwise be empty.
        for piece in [piece for piece in scores if len(piece) > 1] or scores:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._next_shorter = {
            piece: intern(self._longest_prefix(piece[:-1])) for piece in scores
        }
        self._fitting: defaultdict[str, dict[str, str]] = defaultdict(dict)
        self._cached_pairs = 0

    def split(self, text: str) -> list[str]:
        """Return the pieces of `text` in order."""
        longest_match = [*text, ""]
        text_length = len(text)
        for last_index, piece in self._matcher.iter(text):
            longest_match[last_index + 1 - len(piece)] = piece

        failed_bitmap = bytearray(text_length // 8 + 1)
        pair_cache = self._fitting
        pieces = []
        prev_piece = ""
        position = 0
        piece = longest_match[0]
        while position < text_length:
            piece = pair_cache[prev_piece].get(piece) or self._longest_fitting(
                prev_piece, piece
            )
            end = position + len(piece)
            if not piece:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                position = position - len(prev_piece)
                piece = self._next_shorter.get(pieces.pop(), "")
                prev_piece = pieces[-1] if pieces else ""
            elif failed_bitmap[end >> 3] >> (end & 7) & 1:
                piece = self._next_shorter.get(piece, "")
            else:
                pieces.append(piece)
                prev_piece = piece
                position = end
                piece = longest_match[end]
        return pieces

    def _longest_fitting(self, prev_piece: str, piece: str) -> str:
        """Return and cache the longest piece that is a prefix of `piece` and can follow `prev_piece`; empty if none."""
        if self._cached_pairs > _CACHED_PAIRS:
            self._fitting.clear()
            self._cached_pairs = 0
        cache = self._fitting[prev_piece]
        if piece not in cache:
            is_compatible = not piece or self._survives_merging(prev_piece, piece)
            cache[piece] = (
                piece
                if is_compatible
                else self._longest_fitting(
                    prev_piece, self._next_shorter.get(piece, "")
                )
            )
            self._cached_pairs += 1
        return cache[piece]

    def _longest_prefix(self, text: str) -> str:
        while len(text) > 1 and text not in self._scores:
            text = text[:-1]
        return text

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check that BPE on `left + right` yields the same pieces, merging highest score first and leftmost on ties."""
        symbols = list(left + right)
        get_score = self._scores.get
        scores = [get_score(a + b, _MISSING_PIECE_SCORE) for a, b in pairwise(symbols)]
        while scores and (best_score := max(scores)) != _MISSING_PIECE_SCORE:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(
                    symbols[i - 1] + symbols[i], _MISSING_PIECE_SCORE
                )
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], _MISSING_PIECE_SCORE)
        return symbols == ([left, right] if left else [right])
