import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daylake.errors import SettingsError
from daylake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    pack_sum_of_squares,
)
from daylake.llm.queries import build_packing_plan, sequence_packing
from daylake.llm.tokens import tokenize
from daylake.operators.inline import inline_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_documents,
    make_corpus,
    generate_text,
    sample_texts,
)


def validate_sequence_lengths(plan_df, texts, encode):
    """Assert that the plan contains each piece once with no gaps, and return the token count per sequence."""
    rows = plan_df.collect()
    sequence_lengths = defaultdict(int)
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(encode(text), "<u4")
        for piece_index, piece in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (doc_id, piece_index, 4096 * piece_index, len(piece), zlib.crc32(piece))
            )
    assert sorted(row[:5] for row in rows) == expected
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 4096 - row.length
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir, ids_of):
    sequence_lengths = validate_sequence_lengths(
        sequence_packing(spark, sample_dir), sample_texts(sample_dir), ids_of
    )
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 4096 + 1


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (20, "a " * 4095), (21, "a " * 4096)], []],
    ids=["odd", "empty"],
)
def test_edge_cases_are_packed_without_token_loss(spark, ids_of, rows):
    validate_sequence_lengths(
        build_packing_plan(make_corpus(spark, rows)), as_documents(rows), ids_of
    )


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_sum_of_squares(sequence_id, length):
        updated_gaps = gaps | {sequence_id: gaps.get(sequence_id, 12) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    gaps = {}
    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, int), 12), strict=True
    ):
        candidates = [candidate for candidate, gap in gaps.items() if gap >= length]
        if not candidates or 12 * len(gaps) < sum(lengths):
            candidates.append(len(gaps))
        assert sequence_id in candidates and offset == 12 - gaps.get(sequence_id, 12)
        assert compute_sum_of_squares(sequence_id, length) == min(
            compute_sum_of_squares(candidate, length) for candidate in candidates
        )
        gaps[sequence_id] = 12 - offset - length


def test_skewed_lengths_pack_efficiently():
    lengths = np.append(
        np.random.default_rng(0).lognormal(6.5, 1, 7000).astype(int) % 4096 + 1,
        [1400] * 3500,
    )
    sequence_ids, _ = pack_sum_of_squares(np.sort(lengths)[::-1], 4096)
    assert sequence_ids.max() < 1.01 * lengths.sum() / 4096


def test_sequences_preserve_documents_across_packing_batches(spark, vocabulary, ids_of):
    texts = {n: generate_text(n, n % 9) for n in range(100)}
    pieces_df = split_into_pieces(
        tokenize(make_corpus(spark, texts), vocabulary), 64
    ).selectExpr("*", "'clash' AS offset", "1 AS lot")
    unpacked = {}
    for row in assemble_sequences(pack(pieces_df, 64, lot_size=30)).collect():
        assert len(row.ids) <= 4 * 64
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        unpacked |= {
            doc_id: part.tolist()
            for doc_id, part in zip(row.doc_ids, parts, strict=True)
        }
    assert unpacked == {doc_id: ids_of(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(SettingsError):
        pack(
            inline_table(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )
