"""Piece ids against the model's own library, and exact round trips."""

import os
import random

import sentencepiece

from ledgerflow.llm.pieces import decode_texts, encode_texts


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(1)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    syllables = ["the", "ing", "tion", "é", "ß", " ", "  ", "\n", "😀", "日本", "q", "Is", ".", "123", "\t", "ñ"]
    texts = ["".join(rng.choices(syllables, k=rng.randint(0, 300))) for _ in range(300)]
    texts += [None, "", " ", " a", "a ", *(" " * n + "x" for n in range(60)), "ab" * 20_000, "word " * 50_000, "a▁b"]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    for r in encode_texts(spark.createDataFrame(rows, "doc_id long, text string, pieces string"), model_file).collect():
        assert r.pieces == model.encode(texts[r.doc_id] or "") and r.n_pieces == len(r.pieces)
        assert r.restored == ("▁" not in (texts[r.doc_id] or ""))


def test_decoded_ids_give_the_texts_back(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {1: "Straße 日本 😀\n two  spaces ", 2: "", 3: None, 4: "word " * 9000}
    encoded = encode_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model_file)
    assert {r.doc_id: r.text for r in decode_texts(encoded, model_file).collect()} == {i: t or "" for i, t in texts.items()}
    assert decode_texts(spark.createDataFrame([(1, None)], "doc_id long, pieces array<int>"), model_file).first().text == ""


def test_empty_table(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), model_file).count() == 0
