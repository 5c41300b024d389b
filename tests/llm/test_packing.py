"""Tests that sequence packing preserves token IDs, leaves no gaps between pieces and computes valid lower bounds."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gevel.llm import batches
from gevel.llm.corpus import DOCUMENTS
from gevel.llm.packing import (
    assemble_sequences,
    best_fit,
    build_sequences,
    split_into_pieces,
    lower_bound,
    pack_pieces,
    packed_pieces,
)
from gevel.llm.tokenizing import DEFAULT_TOKENIZER, ByteLevelEncoder, encoder_factory
from tests.compare import collect_rows, read_table_rows
from tests.events import count_shuffle_bytes
from tests.llm.made_up import (
    edge_case_documents,
    prose,
    make_texts_df,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from(
        [*" \n\t\x1c\x85\xa0 　'sé9.🙂字«", "  ", "'ll", " the", "<|endoftext|>"]
    )
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return encoder_factory(None)()


def assert_no_gaps(pieces: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert (
            offsets == [piece["offset"] for piece in sequence_pieces]
            and total <= capacity
        )
    return len(sequences)


def min_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_FRAGMENTS.map("".join) | st.text(), max_size=6))
def test_cached_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert isinstance(encoder, ByteLevelEncoder)
    ids, offsets = encoder.ids(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode(text) for text in texts
    ]


def test_encoding_is_correct_after_full_cache_resets(encoder, encode, monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 0)
    assert [encoder.ids(pa.array([text]))[0].tolist() for text in ("a b", "c b")] == [
        encode("a b"),
        encode("c b"),
    ]


@settings(deadline=None)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=7), st.just(capacity)
        )
    )
)
def test_lower_bound_lies_between_trivial_bound_and_optimum(case):
    lengths, capacity = case
    bound, (_, offsets) = lower_bound(np.array(lengths, int), capacity), best_fit(
        sorted(lengths)[::-1], capacity
    )
    assert (
        sum(lengths) / capacity
        <= bound
        <= min_bin_count(lengths, capacity)
        <= offsets.count(0)
    )


def test_lower_bound_improves_on_trivial_bound():
    cases = [51] * 10, [34] * 10, [80] * 5 + [30] * 6
    assert [lower_bound(np.array(lengths), 100) for lengths in cases] == [10, 5, 7]


def test_best_fit_chooses_bin_with_least_remaining_capacity():
    assert best_fit([8, 6, 3, 1, 2], 10) == ([0, 1, 1, 1, 0], [0, 0, 6, 9, 8])


def test_query_packs_all_tokens_into_nearly_full_sequences(spark, samples, encode):
    expected = []
    for document in read_table_rows(samples / "sf0.01", DOCUMENTS):
        ids = np.array([*encode(document["text"]), 2], "<u4")
        for piece_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            expected.append(
                (
                    document["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    pieces = collect_rows(packed_pieces(spark, str(samples / "sf0.01")))
    assert list(pieces[0]) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        assert_no_gaps(pieces, 1024)
        < 1.01 * sum(piece["length"] for piece in pieces) / 1024
    )


def test_exchange_rounds_improve_partitions_above_their_lower_bound(spark):
    rng = random.Random(5)
    pieces_df = spark.createDataFrame(
        [(piece_id, rng.randint(1, 100)) for piece_id in range(1500)],
        "id long, length long",
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 100, partition_pieces=100, exchanges=rounds)
        for rounds in (0, 4)
    )
    assert sorted(row["id"] for row in collect_rows(exchanged.pieces)) == list(
        range(1500)
    )
    assert assert_no_gaps(collect_rows(exchanged.pieces), 100) < assert_no_gaps(
        collect_rows(baseline.pieces), 100
    )
    certificates = collect_rows(exchanged.certificates)
    assert all(row["bound"] <= row["sequences"] for row in certificates) and max(
        row["turn"] for row in certificates
    )


def test_edge_case_rows_round_trip_through_sequences(spark, encode):
    rows = edge_case_documents() + [(20, "a" + " a" * 62), (21, "a" + " a" * 63)]
    packed_df = pack_pieces(
        split_into_pieces(
            with_clashing_columns(make_texts_df(spark, rows)), capacity=64
        ),
        capacity=64,
    ).pieces
    assert_no_gaps(collect_rows(packed_df), 64)
    assert sorted(
        packed_df.filter("doc_id >= 20").select("doc_id", "piece", "length").collect()
    ) == [
        (20, 0, 64),
        (21, 0, 1),
        (21, 1, 64),
    ]
    token_counts = Counter()
    for sequence in collect_rows(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            token_counts.update(
                (piece["doc_id"], token)
                for token in ids[piece["offset"] :][: piece["length"]]
            )
    assert token_counts == Counter(
        (doc_id, token) for doc_id, text in rows for token in [*encode(text), 2]
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(split_into_pieces(make_texts_df(spark, []))).pieces.isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 1024"):
        pack_pieces(spark.createDataFrame([(1025,)], "length long"))


def test_full_length_pieces_are_not_shuffled(spark):
    documents_df = make_texts_df(spark, [prose(seed, 5_000) for seed in range(10)])
    sequences = []
    shuffle_bytes = count_shuffle_bytes(
        spark, lambda: sequences.extend(build_sequences(documents_df).collect())
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences) > 100
    assert shuffle_bytes < sum(len(row.ids) for row in sequences) / 10
