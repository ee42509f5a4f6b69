from __future__ import annotations

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.pieces import PieceCodec, decode_pieces, default_model, encode_pieces

TEXTS = [None, "", " ", "a", "  two  spaces ", "line\n\nends\n", "\ttab", "日本語 🙂", "▁marks ▁", "word" * 2000,
         "Ordinary English sentences, with commas; and (brackets)."]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(default_model())


@given(st.text(alphabet=st.sampled_from("abeinorst ABT.,\n1é🙂"), max_size=80))
@settings(max_examples=400, deadline=None)
def test_ids_equal_the_library_and_decode_to_the_text(codec, text):
    ids = codec.encode([text])[0].tolist()
    assert ids == sentencepiece.SentencePieceProcessor(model_file=default_model()).encode(text)
    assert codec.decode(ids) == text


def test_tables_round_trip(rows):
    docs = rows([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, exact string")
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(docs)).collect()}
    assert [got[i].decoded for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    assert all(r.exact is True for r in got.values())
    assert encode_pieces(docs.limit(0)).collect() == []
