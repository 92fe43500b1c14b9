import os
import random
import struct
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tapemill.llm.pieces import PieceModel
from tapemill.llm.queries import PIECE_MODEL_FILE, piece_ids, piece_model
from tapemill.llm.tokenizing import Encoder, decode, decode_ids, encode_texts
from tests.llm.samples import frame, get_physical_plan, add_extra_columns


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def encoder():
    return Encoder(piece_model())


def build_unigram_model(*extra_pieces):
    """Serialize a synthetic unigram model that collapses whitespace and has no byte fallback."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    rng = random.Random(0)
    words = [
        "".join(word) for length in (1, 2, 3) for word in product("abcé", repeat=length)
    ]
    texts = ["▁", *words, *(f"▁{word}" for word in words[::3]), "a▁b"]
    pieces = [
        ("<unk>", 0, 2),
        *((text, -rng.uniform(2, 9), 1) for text in texts),
        *extra_pieces,
    ]
    return b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for text, score, piece_type in pieces
    )


def test_corpus_token_ids_match_sentencepiece(spark, corpus_dir, documents, library):
    rows = piece_ids(spark, corpus_dir).toArrow().to_pylist()
    assert len(rows) == len(documents)
    for row in rows:
        assert row["ids"] == library.encode(documents[row["doc_id"]]["text"])
        assert row["round_trip"] and row["n_tokens"] == len(row["ids"])


@given(st.lists(st.text() | st.text("aeinst -=.\r\n", max_size=80), max_size=4))
def test_arbitrary_text_token_ids_match_sentencepiece(library, encoder, texts):
    ids = encoder.encode(texts)
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode(ids, piece_model()).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_concatenated_and_repeated_pieces_match_sentencepiece(library, encoder):
    rng = random.Random(0)
    pieces = [text.replace("▁", " ") for text in piece_model().score_of]
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(5000)]
    texts += [
        pattern * repeats + "x"
        for pattern in (" ", "a", "-", "ab", "=")
        for repeats in range(70)
    ]
    assert encoder.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_unigram_segmentation_matches_sentencepiece():
    rng = random.Random(1)
    model_proto = build_unigram_model()
    model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = ["".join(rng.choices("abcé  xy", k=rng.randrange(30))) for _ in range(500)]
    texts += ["".join(rng.choices("abcé", k=200)) for _ in range(5)]
    encoded = Encoder(model).encode(texts)
    for text, ids, decoded in zip(
        texts, encoded.to_pylist(), decode(encoded, model).to_pylist()
    ):
        # Ignore order: segmentations with the same pieces have the same score.
        assert sorted(ids) == sorted(reference.encode(text))
        assert decoded == reference.decode(reference.encode(text))


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_unigram_model(("<tag>", 0, 4)))


def test_encodes_edge_case_rows_without_truncation(spark, library):
    texts = [None, "", " ", "a\x00🙂</s>", "a▁b", "a" * 50_000, "long text, " * 100_000]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded = encode_texts(
        add_extra_columns(frame(spark, rows), "ids extra"), piece_model()
    )
    assert encoded.columns == ["doc_id", "text", "extra", "ids", "round_trip"]
    result = decode_ids(encoded, piece_model()).toArrow().to_pydict()
    assert result["ids"] == [library.encode(text or "") for _, text in rows]
    assert result["text"] == [(text or "").replace("▁", " ") for _, text in rows]
    assert result["round_trip"] == [text != "a▁b" for _, text in rows]
    assert "Exchange" not in get_physical_plan(encoded)
    assert encode_texts(frame(spark, []), piece_model()).collect() == []


def test_decodes_edge_case_token_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [None, [], [1, *word_ids, 2], [None], [-1, 10**6], [lead_byte_id]]
    decoded = decode_ids(
        frame(spark, zip(id_lists), "ids ARRAY<INT>"), piece_model(), keep=[]
    )
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        "word",
        "⁇ ",
        "⁇  ⁇ ",
        "\ufffd",
    ]
