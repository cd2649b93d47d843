"""Fixed-width bit packing for unsigned integers of up to 32 bits, least significant bit first."""

from __future__ import annotations

import numpy as np

_WORD_BYTES = 8


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack each value into ``bit_width`` bits, zero-padding the last byte."""
    if not 1 <= bit_width <= 32 or int(values.max(initial=0)) >> bit_width:
        raise ValueError(
            f"The values do not fit {bit_width} bits, or that width is not between 1 and 32"
        )
    all_bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(all_bits[:, :bit_width], bitorder="little").tobytes()


def unpack_bits(packed: bytes, bit_width: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` values from index ``start``, reading only the bytes that contain them."""
    byte_offset, bit_offset = divmod(start * bit_width, 8)
    num_bytes = (bit_offset + count * bit_width + 7) // 8
    # View the buffer as overlapping 64-bit words, one per byte offset, so each value fits within a single word.
    words = np.ndarray(
        num_bytes,
        "<u8",
        packed[byte_offset : byte_offset + num_bytes] + bytes(_WORD_BYTES),
        strides=(1,),
    )
    bit_positions = np.arange(bit_offset, bit_offset + count * bit_width, bit_width)
    return (
        (words[bit_positions >> 3] >> (bit_positions & 7).view(np.uint64))
        & np.uint64(2**bit_width - 1)
    ).astype("<u4")
