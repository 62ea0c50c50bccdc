import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daylake.errors import SettingsError, StoreError
from daylake.llm.huffman import HuffmanCode, compute_code_lengths
from daylake.llm.queries import huffman_token_files
from daylake.llm.token_files import TokenFile, read_token_files, write_token_files
from daylake.llm.tokens import Encoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_documents,
    collect_by_id,
    make_corpus,
    generate_text,
    sample_texts,
)

# Fragments likely to tokenize differently if text is split or lowercased in the wrong place.
EDGE_CASE_FRAGMENTS = [
    *"éíà× \n aJAs.,!?'1ßΣİ<|̸̌",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def expected_rows(texts, encode):
    encoded_docs = [np.array(encode(text), "<u4") for text in texts.values()]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return {
        doc_id: (start, len(token_ids), token_ids.tobytes())
        for doc_id, token_ids, start in zip(texts, encoded_docs, starts, strict=False)
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    definition = Vocabulary.load(name, 1).definition
    encoder = Encoder(definition, cached_words=20)
    tokenizer = Tokenizer.from_str(definition)

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_length):
    lengths = compute_code_lengths(np.array(counts), max_length)
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert np.dot(counts, lengths) == (np.array(valid_lengths) @ counts).min()


@settings(deadline=None)
@given(st.lists(st.integers(0, 39), min_size=1), st.sampled_from([6, 11, 24]))
def test_decodes_from_any_codeword_offset(token_ids, max_length):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_length))
    stream, offsets = code.encode(np.array(token_ids))
    assert code.lengths.max() == max_length
    assert (
        code.decode(stream, offsets[:1], np.array([len(token_ids)])).tolist()
        == token_ids
    )
    assert (
        code.decode(stream, offsets, np.ones(len(token_ids), int)).tolist() == token_ids
    )


def test_rejects_insufficient_max_code_length():
    with pytest.raises(SettingsError):
        compute_code_lengths(np.ones(9, int), 3)


def test_sample_round_trips(spark, sample_dir, ids_of):
    expected = expected_rows(sample_texts(sample_dir), ids_of)
    digests = {
        doc_id: (start, count, zlib.crc32(token_bytes))
        for doc_id, (start, count, token_bytes) in expected.items()
    }
    assert collect_by_id(huffman_token_files(spark, sample_dir)) == digests


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "wordless", "empty"]
)
def test_edge_cases_round_trip_through_small_files(
    spark, tmp_path, vocabulary, ids_of, rows
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_corpus(spark, rows), vocabulary, output_dir, block_ids=7, file_ids=50
    )
    assert collect_by_id(read_token_files(spark, output_dir)) == expected_rows(
        as_documents(rows), ids_of
    )


def test_token_file_is_compact_supports_range_reads_and_rejects_overwrite(
    spark, tmp_path, vocabulary, ids_of
):
    docs_df = make_corpus(spark, {5: generate_text(5, 50_000)})
    token_ids = ids_of(generate_text(5, 50_000))
    write_token_files(docs_df, vocabulary, str(tmp_path / "out"))
    (path,) = (tmp_path / "out").glob("*.huff")
    token_file = TokenFile(pa.OSFile(str(path)))
    for start, stop in [
        (0, 1),
        (511, 513),
        (512, 1024),
        (9000, 9000),
        (len(token_ids) - 700, len(token_ids)),
    ]:
        assert token_file.read(start, stop).tolist() == token_ids[start:stop]
    assert path.stat().st_size < 1.5 * len(token_ids)
    with pytest.raises(StoreError):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(StoreError):
        write_token_files(docs_df, vocabulary, str(tmp_path / "out"))
