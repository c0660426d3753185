"""Test tokenization against the underlying tokenizer, and packing against a sequential reference bin packer."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import array, binary, string
from tokenizers import Tokenizer

from boomerang.errors import MissingInputError, SchemaError
from boomerang.llm import jobs
from boomerang.llm.packing import assemble_sequences, pack_pieces, place_lengths
from boomerang.llm.tokenization import (
    WordEncoder,
    WordCache,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    checked_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import configured, collect_records, read_sample_rows

FRAGMENTS = [
    *" \n\t.,'sé1\x85\xa0\x1c\u2003\u3000\u1680中🙂",
    "  ",
    "Word",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoders(name: str = jobs.TOKENIZER) -> tuple[Tokenizer, WordEncoder]:
    return Tokenizer.from_file(resolve_tokenizer_path(name)), WordEncoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8")
    )


def encode_token_bytes(text: str | None) -> bytes:
    return np.array(
        [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    large_lengths, loads = (
        sorted(length for length in lengths if 3 * length > capacity),
        [],
    )
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        loads = sorted([*loads, 0], reverse=True)
        loads[
            next(i for i, load in enumerate(loads) if load + length <= capacity)
        ] += length
    return sorted(filter(None, loads))


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_tokenizer_ids(name, texts):
    tokenizer, encoder = encoders(name)
    ids, offsets = encoder.encode(array(texts, string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def doubled(words):
    return array([2 * word for word in words.to_pylist()], binary())


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.binary(max_size=2) | st.just(b"long" * 20), max_size=9, unique=True
        ),
        max_size=9,
    )
)
def test_word_cache_handles_hash_collisions_and_overflow(batches):
    word_cache = WordCache(max_words=5, slot_bits=3)
    for words in (array(batch, binary()) for batch in batches * 2):
        assert word_cache.ids_of(words, doubled) == doubled(words)


def test_cached_words_are_not_retokenized():
    word_cache = WordCache()
    words = array([b"ka", b"ak", b" ka"])
    word_cache.ids_of(words, doubled)
    assert word_cache.ids_of(
        words, lambda misses: pytest.fail(f"asked again for {misses}")
    ) == doubled(words)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_histogram_packing_matches_sequential_packing(histogram):
    loads = Counter()
    for placement in place_lengths(histogram, 24):
        for piece in range(placement.n_pieces):
            sequence, slot = divmod(piece, placement.per_sequence)
            assert (
                loads[placement.first_sequence + sequence]
                == placement.first_offset + slot * placement.length
            )
            loads[placement.first_sequence + sequence] += placement.length
    assert sorted(loads.values()) == reference_bin_loads(
        list(Counter(histogram).elements()), 24
    )


def test_placement_count_does_not_grow_with_corpus_size():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()
    assert len(place_lengths(dict(enumerate(counts, 1)), 2048)) < 10 * 2048


def test_tokens_round_trip_through_packed_sequences(spark):
    rows = [
        *((i, generate_prose(i, 3 * i)) for i in range(40)),
        (40, " a" * 63),
        (41, " a" * 64),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(jobs.TOKENIZER), capacity=64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df.withColumnRenamed("start", "before")),
        capacity=64,
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    reconstructed = defaultdict(bytes)
    for row in sorted(
        checked_rows(packed_df, pieces_df.collect()), key=lambda row: row["piece"]
    ):
        assert 4 * row["before"] == len(reconstructed[row["doc_id"]]) and (
            row["piece"] == 0 or row["length"] == 64
        )
        reconstructed[row["doc_id"]] += sequences[row["sequence_id"]][
            4 * row["offset"] :
        ][: 4 * row["length"]]
    assert reconstructed == {doc_id: encode_token_bytes(text) for doc_id, text in rows}
    assert max(map(len, sequences.values())) == 4 * 64


def test_packs_edge_case_rows_without_gaps_or_overlaps(spark):
    rows, loads = make_edge_case_rows(), Counter()
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), resolve_tokenizer_path(jobs.TOKENIZER)
        )
    )
    for row in collect_records(packed_df, "offset"):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    assert max(loads.values()) == 2048 and 4 * loads.total() == sum(
        len(encode_token_bytes(text)) for _, text in rows
    )


def test_packs_skewed_lengths_without_shuffling_pieces(spark, as_if_large):
    pieces_df = spark.range(0, 3000, 1, 20).selectExpr(
        "id", "if(id % 3 = 0, 7, 1 + id % 64) AS length"
    )
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "50"}):
        packed_df = pack_pieces(pieces_df, capacity=64)
        loads = Counter()
    plan = packed_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Bucketed: true" in plan
        and "Sort" not in plan
    )
    rows = collect_records(packed_df, "offset")
    for row in rows:
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    assert sorted(row["id"] for row in rows) == list(range(3000))
    assert sorted(loads.values()) == reference_bin_loads(
        [row["length"] for row in rows], 64
    )
    assert not spark.catalog.listTables(pattern="boomerang_*")


@pytest.mark.parametrize("length", ["NULL", "0", "2049"])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(SchemaError, match="length from 1 to 2048"):
        pack_pieces(spark.range(1).selectExpr(f"int({length}) AS length"))


def test_missing_tokenizer_error_includes_filename(tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        resolve_tokenizer_path("absent.json", tmp_path)


def test_job_packs_sample_data_correctly_with_low_padding(spark, sample_dir):
    tokens = {
        row["doc_id"]: encode_token_bytes(row["text"])
        for row in read_sample_rows("documents")
    }
    pieces = jobs.best_fit_packing(spark, sample_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(tokens[row.doc_id][4 * row.start :][: 4 * row.length])
        for row in pieces
    )
    assert (
        len({row.sequence_id for row in pieces})
        <= 1.02 * sum(map(len, tokens.values())) / 4 / 2048 + 1
    )
