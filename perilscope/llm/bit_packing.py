"""Token file format: fixed-width, bit-packed token ids with a block offset table.

A file is little-endian and contains, in order:

- one block per document: its token ids, least significant bit first, padded to a byte boundary;
- one `BLOCK_ENTRY_DTYPE` record per block, plus a sentinel record that marks the end;
- a `FOOTER_DTYPE` record.
"""

from typing import BinaryIO

import numpy as np

MAGIC = b"PSTOKEN1"
FOOTER_DTYPE = np.dtype([("bits", "<i8"), ("blocks", "<i8"), ("magic", "S8")])
BLOCK_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("id_is_null", "?"),
        ("first_token", "<i8"),
        ("first_byte", "<i8"),
    ]
)


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every token id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids at a fixed width of at most 32 bits."""
    if len(token_ids) and (token_ids.min() < 0 or int(token_ids.max()) >> bits):
        raise ValueError(f"An id does not fit {bits} bits")
    bit_matrix = np.unpackbits(
        token_ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int, start_bit: int = 0) -> np.ndarray:
    """Unpack `count` token ids by loading the 64-bit word at each id's starting byte."""
    words = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    bit_offsets = np.arange(start_bit, start_bit + count * bits, bits)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7) & (2**bits - 1)).astype("<u4")


class TokenFileWriter:
    """Appends blocks to an open stream."""

    def __init__(self, stream: BinaryIO, bits: int):
        self._stream = stream
        self._bits = bits
        self._entries = []
        self.tokens = self.size = 0

    def __len__(self) -> int:
        return len(self._entries)

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document."""
        self._entries.append((doc_id or 0, doc_id is None, self.tokens, self.size))
        self.size += self._stream.write(pack(token_ids, self._bits))
        self.tokens += len(token_ids)

    def finish(self) -> None:
        """Write the offset table and footer. The file is invalid until this is called."""
        self._stream.write(
            np.array(
                [*self._entries, (0, True, self.tokens, self.size)], BLOCK_ENTRY_DTYPE
            ).tobytes()
        )
        self._stream.write(
            np.array((self._bits, len(self), MAGIC), FOOTER_DTYPE).tobytes()
        )


class TokenFileReader:
    """Provides random access to an open, seekable file, reading only the offsets and the requested token ids."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, 2) - FOOTER_DTYPE.itemsize
        if footer_offset < 0 or not (
            footer := self._read(footer_offset, FOOTER_DTYPE.itemsize)
        ).endswith(MAGIC):
            raise ValueError("Not a complete token file")
        self.bits, num_blocks, _ = np.frombuffer(footer, FOOTER_DTYPE).item()
        table_size = (num_blocks + 1) * BLOCK_ENTRY_DTYPE.itemsize
        table = np.frombuffer(
            self._read(footer_offset - table_size, table_size), BLOCK_ENTRY_DTYPE
        )
        self.doc_ids = np.ma.array(
            table["doc_id"][:-1], mask=table["id_is_null"][:-1], copy=True
        )
        self.first_tokens = table["first_token"].copy()
        self._first_bytes = table["first_byte"].copy()

    def document(self, block_index: int) -> np.ndarray:
        """Return the token ids of the document at `block_index`."""
        return self._within(
            block_index, *self.first_tokens[block_index : block_index + 2].tolist()
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [start, stop) across documents, truncated at the end of the file."""
        start_block = np.searchsorted(self.first_tokens[1:], start, "right")
        stop_block = np.searchsorted(self.first_tokens[:-1], stop)
        offsets = (
            self.first_tokens[start_block : stop_block + 1].clip(start, stop).tolist()
        )
        parts = [
            self._within(block_index, *offsets[i : i + 2])
            for i, block_index in enumerate(range(start_block, stop_block))
        ]
        return np.concatenate([np.zeros(0, "<u4"), *parts])

    def _within(self, block_index: int, start: int, stop: int) -> np.ndarray:
        byte_offset, bit_offset = divmod(
            (start - int(self.first_tokens[block_index])) * self.bits, 8
        )
        data = self._read(
            int(self._first_bytes[block_index]) + byte_offset,
            (bit_offset + (stop - start) * self.bits + 7) // 8,
        )
        return unpack(data, self.bits, stop - start, bit_offset)

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
