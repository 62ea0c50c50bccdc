import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daylake.llm.arrays import lengths_to_offsets
from daylake.llm.parcels import (
    MIN_COMPRESS_BYTES,
    pack_numbers,
    pack_texts,
    unpack_numbers,
    unpack_texts,
)

LONGS = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [-(2**63), 2**63 - 1, 0, -1, 63, 64]
)
TEXTS = st.builds(
    bytes.__mul__, st.binary(max_size=9), st.sampled_from([1, MIN_COMPRESS_BYTES])
)


@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(LONGS, LONGS), max_size=4), max_size=6))
def test_number_batches_round_trip_in_any_order(batches):
    columns = (
        np.array([row for batch in batches for row in batch], np.int64).reshape(-1, 2).T
    )
    packed = pack_numbers(
        columns, lengths_to_offsets(np.array([len(batch) for batch in batches]))
    )
    reordered = pa.array(packed.to_pylist()[::-1], pa.binary()).slice(1)
    assert unpack_numbers(reordered, 2).T.tolist() == [
        list(row) for batch in batches[::-1][1:] for row in batch
    ]


def test_consecutive_ids_encode_as_one_byte_deltas():
    packed = pack_numbers([np.arange(2**40, 2**40 + 100)], np.array([0, 100]))
    assert len(packed[0].as_py()) == 6 + 99


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=12))
def test_compressed_and_uncompressed_texts_round_trip(texts):
    packed, is_compressed = pack_texts(pa.array(texts, pa.binary()))
    assert is_compressed.to_pylist() == [
        len(text) >= MIN_COMPRESS_BYTES for text in texts
    ]
    assert (
        unpack_texts(packed.slice(1), is_compressed.slice(1)).to_pylist() == texts[1:]
    )
