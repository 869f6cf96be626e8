import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bathecast.llm.piece_coding import Decoder, Encoder, SentencePieceCodec
from bathecast.llm.queries import tokenizer_round_trip
from bathecast.llm.vocabulary import PieceVocabulary, load_tokenizer
from tests.llm.support import generate_text, sha256
from tests.support.rows import table

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "a▁b",
    "▁",
    "\n",
    "\r\n\r\r",
    "a\x00b",
    "<s>",
    "<0x41>",
    "�",
    "ﬁ①",
    "😀𠀀",
    "é",
]


@pytest.fixture(scope="module")
def model():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(PieceVocabulary.of(model))


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(PieceVocabulary.of(model))


def test_query_matches_sentencepiece(spark, corpus_folder, corpus, model):
    expected = []
    for document in corpus:
        ids = model.encode(document["text"] or "")
        expected.append(
            (
                document["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(model.decode(ids)),
            )
        )
    assert sorted(
        map(tuple, tokenizer_round_trip(spark, corpus_folder).collect())
    ) == sorted(expected)


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text(" ▁aeinrst=-\r\n"), min_size=1, max_size=20))
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(
    model, encoder, decoder, texts
):
    encoded = encoder(pa.array(texts))
    assert encoded.to_pylist() == model.encode(texts)
    assert decoder(encoded).to_pylist() == [
        model.decode(ids) for ids in model.encode(texts)
    ]


def test_encodes_concatenated_and_repeated_pieces_around_length_limit(model, encoder):
    rng = random.Random(0)
    pieces = [
        piece.strip() for piece in PieceVocabulary.of(model).ids if piece.isascii()
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 30))) for _ in range(3000)]
    texts += [
        "".join(rng.choices("aeinrst", k=length))
        for length in (100, 255, 256, 257, 5000)
    ]
    counts = (*range(40), 255, 256, 700)
    texts += [
        unit * n + suffix
        for unit in (" ", "a", "=", "ab", "漢")
        for n in counts
        for suffix in "x "
    ]
    assert encoder(pa.array(texts)).to_pylist() == model.encode(texts)


def test_decode_matches_sentencepiece_on_noncanonical_id_sequences(model, decoder):
    rng = random.Random(0)
    special_ids = [
        0,
        1,
        2,
        *(3 + value for value in "▁é A".encode()),
        258,
        *model.piece_to_id(["▁", "▁▁", "▁a", "b"]),
    ]
    for _ in range(1500):
        ids = rng.choices(special_ids, k=rng.randrange(6))
        assert decoder(pa.array([ids], pa.list_(pa.int64()))).to_pylist() == [
            model.decode(ids)
        ], ids


def test_codec_handles_null_empty_duplicate_and_long_texts(spark, model):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 500_000),
        "a" * 100_000,
        " " * 50_000,
    ]
    codec = SentencePieceCodec()
    df = table(spark, "text string, ids string", [(text, "old") for text in texts])
    result = (
        df.withColumn("ids", codec.encode("text"))
        .withColumn("decoded", codec.decode("ids"))
        .toArrow()
    )
    assert len(result) == len(texts)
    for row in result.to_pylist():
        assert row["ids"] == model.encode(row["text"] or "") and row[
            "decoded"
        ] == model.decode(row["ids"])

    decoded_invalid_df = table(
        spark, "ids array<int>", [(None,), ([None, -1, 32_000],)]
    ).select(codec.decode("ids"))
    assert sorted(row[0] for row in decoded_invalid_df.collect()) == [
        "",
        model.decode([0, 0, 0]),
    ]
    assert (
        table(spark, "text string", []).select(codec.round_trip("text")).collect() == []
    )
