"""Test encoding and decoding against the SentencePiece library. Edge-case texts are synthetic."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from millrace.frames import create_local_df
from millrace.llm import batches, queries, tokenization
from millrace.llm.piece_model import default_model_path, load_sentencepiece_model
from tests.llm import plain
from tests.support.tables import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def model():
    return load_sentencepiece_model(default_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


def test_round_trip_query_matches_sentencepiece(spark, small_dir, given, library):
    ids_by_doc = {
        row["doc_id"]: library.encode(row["text"]) for row in given("documents")
    }
    assert sorted(collect_tuples(queries.piece_round_trip(spark, small_dir))) == sorted(
        (doc_id, len(ids), plain.digest(ids), plain.digest([library.decode(ids)]))
        for doc_id, ids in ids_by_doc.items()
    )


@pytest.mark.parametrize("longest_in_rounds", [1, 256, 10_000])
def test_round_and_heap_merges_match_sentencepiece(
    model, library, monkeypatch, longest_in_rounds
):
    monkeypatch.setattr(tokenization, "LONGEST_WORD_IN_ROUNDS", longest_in_rounds)
    rng = random.Random(1)
    fragments = [*"  abeth▁\n\r.=-é中文🧪\x001\ufeff", "<s>", "<0x41>", "ing"]
    texts = ["", " ", "a" * 700, " " * 700 + "x", "ab" * 400] + [
        "".join(
            rng.choice(fragments) * rng.choice([1, 1, 2, 7, 40]) for _ in range(n % 30)
        )
        for n in range(1500)
    ]
    ids = tokenization.encode_texts(model, pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert tokenization.decode_ids(model, ids).to_pylist() == library.decode(
        ids.to_pylist()
    )


def test_edge_case_rows_round_trip(documents, cluttered, model, library, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 50)
    inputs = [
        (1, None),
        (2, ""),
        (3, " twice "),
        (3, " twice "),
        (None, "long text " * 50_000),
    ]
    encoded_df = tokenization.encode(cluttered(documents(inputs)), model)
    rows = collect_dicts(tokenization.decode(encoded_df, model))
    assert [row["ids"] for row in rows] == [
        library.encode(text or "") for _, text in inputs
    ]
    assert [(row["doc_id"], row["decoded"]) for row in rows] == [
        (i, t or "") for i, t in inputs
    ]
    assert {row["a.b"] for row in rows} == {"mine"} and encoded_df.columns.count(
        "ids"
    ) == 1
    assert tokenization.encode_and_decode(documents([]), model).collect() == []


def test_decoding_control_ids_and_invalid_bytes_matches_sentencepiece(
    spark, model, library
):
    in_vocab_ids = [
        [1, 264, 2],
        [0, 264],
        [229, 153, 264],
        [35, 264],
        [28705, 28705, 264],
        [],
    ]
    df = create_local_df(
        spark,
        [(ids,) for ids in [*in_vocab_ids, None, [None, -1, 264, 32_000]]],
        "ids array<int>",
    )
    decoded = [row["decoded"] for row in collect_dicts(tokenization.decode(df, model))]
    assert decoded == [*map(library.decode, in_vocab_ids), "", "a"]


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "blank.model").write_bytes(b"")
    with pytest.raises(ValueError, match="must be a BPE model"):
        load_sentencepiece_model(str(tmp_path / "blank.model"))


def test_decoding_random_control_and_byte_ids_matches_sentencepiece(model, library):
    rng = random.Random(2)
    candidate_ids = [
        0,
        1,
        2,
        264,
        28705,
        *model.byte_ids[list("é中 ".encode())].tolist(),
    ]
    id_lists = [rng.choices(candidate_ids, k=n % 9) for n in range(5000)]
    decoded = tokenization.decode_ids(model, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]
