"""Random access into a DEFLATE stream (RFC 1951). All decoding is delegated to zlib.

A stream is a sequence of blocks that can start at any bit offset and back-reference the previous
32 KiB of output (the sliding window). A reader starting mid-stream must locate a block boundary
and initially decode without the window (Kerbiriou and Chikhi, "Parallel decompression of
gzip-compressed files", 2019).

Windows are therefore stored as 16-bit symbols. A value below 256 is a known byte, and
``WINDOW + n`` is a placeholder for byte ``n`` of an earlier, unresolved window.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.sources.uploads import READ_BYTES

WINDOW = 1 << 15
SEARCH_BYTES, TRIAL_BYTES = 1 << 14, 1 << 17
# An empty dynamic Huffman block (only the end-of-block symbol), least significant bit first.
EMPTY_BLOCK = 0x35FFC10000000000081E004
EMPTY_BLOCK_BITS = 93
# The CRC-32 polynomial in reflected form: the constant term is the most significant bit.
CRC_POLYNOMIAL = 0xEDB88320


@dataclass(frozen=True)
class DeflatedStream:
    """A DEFLATE stream of ``length`` bytes at ``offset`` in an open file. Positions are in bits."""

    file: pa.NativeFile
    offset: int
    length: int

    def next_block(self, start: int, limit: int) -> int:
        """Return the first likely block boundary at or after ``start``, or ``limit`` if none.

        Both arguments must be byte-aligned. False positives are rare, but only a checksum can
        rule them out.
        """
        for byte_pos in range(start // 8, limit // 8, SEARCH_BYTES):
            size = min(SEARCH_BYTES, limit // 8 - byte_pos)
            for bit_pos in (
                8 * byte_pos
                + _find_candidate_headers(self._read(byte_pos, size + 16), size)
            ).tolist():
                if self._inflates(bit_pos):
                    return bit_pos
        return limit

    def outline(self, start: int, end: int) -> tuple[int, bytes]:
        """Return the decompressed size and final window of the range between two block boundaries.

        Bytes copied from the initial window appear as placeholders in the final window.
        """
        symbols = np.frombuffer(placeholder_window(), np.uint16)
        tails = []
        # The two dummy windows differ in every byte, so the outputs differ exactly where a byte
        # was copied from the initial window.
        for dummy_window in (symbols, symbols ^ (symbols >> 8)):
            size = 0
            tail = dummy_window.astype(np.uint8).tobytes()
            for chunk in self._inflate(start, end, tail):
                size = size + len(chunk)
                tail = (tail + chunk[-WINDOW:])[-WINDOW:]
            tails.append(np.frombuffer(tail, np.uint8).astype(np.uint16))
        return size, (tails[0] | ((tails[0] ^ tails[1]) << 8)).tobytes()

    def read_on(self, start: int, window: bytes) -> Iterator[bytes]:
        """Decompress from the block at ``start`` to the end, given the preceding ``window``."""
        symbols = np.frombuffer(window, np.uint16)
        return self._inflate(
            start, 8 * self.length, symbols[symbols < 256].astype(np.uint8).tobytes()
        )

    def _inflates(self, start: int) -> bool:
        try:
            for _ in self._inflate(start, start + 8 * TRIAL_BYTES, bytes(WINDOW)):
                pass
        except zlib.error:
            return False
        return True

    def _inflate(self, start: int, end: int, window: bytes) -> Iterator[bytes]:
        inflater = zlib.decompressobj(-zlib.MAX_WBITS, window)
        start_byte = start // 8
        end_byte = min(-(-end // 8), self.length)
        for byte_pos in range(start_byte, end_byte, TRIAL_BYTES):
            data = self._read(byte_pos, min(TRIAL_BYTES, end_byte - byte_pos))
            data = (
                _pad_with_empty_blocks(data, start % 8)
                if byte_pos == start_byte
                else data
            )
            while not inflater.eof and (chunk := inflater.decompress(data, READ_BYTES)):
                yield chunk
                data = inflater.unconsumed_tail
            if inflater.unused_data:
                raise zlib.error("the stream ends early")

    def _read(self, byte_pos: int, size: int) -> bytes:
        return self.file.read_at(
            min(size, self.length - byte_pos), self.offset + byte_pos
        )


class StoredStream(DeflatedStream):
    """An uncompressed stream with the same interface, readable from any byte offset."""

    def next_block(self, start: int, limit: int) -> int:
        return min(start, limit)

    def outline(self, start: int, end: int) -> tuple[int, bytes]:
        return (end - start) // 8, placeholder_window()

    def read_on(self, start: int, window: bytes) -> Iterator[bytes]:
        return (
            self._read(byte_pos, READ_BYTES)
            for byte_pos in range(start // 8, self.length, READ_BYTES)
        )


def placeholder_window() -> bytes:
    """Return the identity window, in which each symbol is a placeholder for its own position."""
    return np.arange(WINDOW, 2 * WINDOW, dtype=np.uint16).tobytes()


def follow(earlier: bytes, later: bytes) -> bytes:
    """Resolve the placeholders in ``later`` against ``earlier``. This operation is associative."""
    earlier_symbols = np.frombuffer(earlier, np.uint16)
    later_symbols = np.frombuffer(later, np.uint16)
    return np.where(
        later_symbols < WINDOW, later_symbols, earlier_symbols[later_symbols % WINDOW]
    ).tobytes()


def crc_contribution(crc: int, bytes_after: int) -> int:
    """Shift a chunk's CRC-32 by ``bytes_after`` bytes so it can be XORed into the overall CRC."""
    factor = 1 << 31 - 8
    while bytes_after:
        crc = _gf2_multiply(crc, factor) if bytes_after & 1 else crc
        factor = _gf2_multiply(factor, factor)
        bytes_after = bytes_after >> 1
    return crc


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = (b >> 1) ^ CRC_POLYNOMIAL * (b & 1)
    return product


def _find_candidate_headers(data: bytes, size: int) -> np.ndarray:
    """Return bit offsets in the first ``size`` bytes where a dynamic Huffman block could start."""
    words = np.ndarray(size + 8, "<u8", data.ljust(size + 16, b"\0"), strides=1)
    headers = (words[:size, None] >> np.arange(8, dtype=np.uint64)).ravel()
    is_candidate = (
        (headers & 7 == 4) & (headers >> 3 & 31 < 30) & (headers >> 8 & 31 < 30)
    )
    offsets = np.flatnonzero(is_candidate).astype(np.uint64)
    # The 4 to 19 three-bit code lengths starting at bit 17 must form a complete prefix code.
    packed = words[(offsets + 17) // 8] >> (offsets + 17) % 8
    slots = np.arange(19, dtype=np.uint64)
    lengths = (packed[:, None] >> 3 * slots & 7) * (
        slots < 4 + (headers[offsets, None] >> 13 & 15)
    )
    return offsets[((128 >> lengths) % 128).sum(axis=1) == 128]


def _pad_with_empty_blocks(data: bytes, n_bits: int) -> bytes:
    """Replace the first ``n_bits`` with empty blocks, since zlib must start on a byte boundary."""
    padding = width = 0
    while width % 8 != n_bits:
        padding = padding | EMPTY_BLOCK << width
        width = width + EMPTY_BLOCK_BITS
    return (padding | data[0] >> n_bits << width).to_bytes(
        width // 8 + 1, "little"
    ) + data[1:]
