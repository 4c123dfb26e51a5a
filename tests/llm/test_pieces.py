"""SentencePiece ids, their decoding and sampled segmentations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import sentencepiece

from tests.llm.cases import ODD_TEXTS, documents, prose
from tillroll.llm.pieces import Vocabulary, decode_pieces, encode_texts, read_model, sampled


def test_encoding_and_samples_decode_to_the_text(spark):
    texts = [prose(1, 50), "a  b\n\tc É ▁", *ODD_TEXTS]
    model = read_model()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_texts(documents(spark, texts), model)
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        if "▁" in text:
            continue
        assert row.decoded_equal and row.ids == processor.encode(text)
        ways = [tuple(sample.ids) for sample in row.samples]
        assert len(set(ways)) == len(ways) and {processor.decode(list(way)) for way in ways} == {text}
    plain = decode_pieces(encoded, model).where("doc_id = 0").first()
    assert plain.text == texts[0]
    assert encode_texts(documents(spark, texts).limit(0), model).count() == 0


def test_samples_are_drawn_without_replacement_at_the_stated_rates():
    vocabulary = Vocabulary(sentencepiece.SentencePieceProcessor(model_proto=read_model()))
    drawn = sampled(["then"] * 4000, np.arange(4000, dtype=np.uint64), vocabulary, 2)
    first = Counter(tuple(ways[0]["ids"]) for ways in drawn)
    chance = {tuple(way["ids"]): math.exp(way["log_probability"]) for ways in drawn for way in ways}
    assert all(abs(first[way] / 4000 - p) < 0.03 for way, p in chance.items())
    # Weighted by inclusion, the samples' probabilities add up to one on average.
    total = sum(math.exp(way["log_probability"]) / way["inclusion"] for ways in drawn for way in ways)
    assert abs(total / 4000 - 1) < 0.03
    again = sampled(["other", "then"], np.array([9, 5], np.uint64), vocabulary, 2)
    assert [way["ids"].tolist() for way in again[1]] == [way["ids"].tolist() for way in drawn[5]]


def test_very_unlikely_segmentations_are_found_too():
    vocabulary = Vocabulary(sentencepiece.SentencePieceProcessor(model_proto=read_model()))
    ways, = sampled(["a"], np.zeros(1, np.uint64), vocabulary, 2)
    assert len({tuple(way["ids"]) for way in ways}) == 2
    assert min(way["log_probability"] for way in ways) < math.log(1e-6)


def test_lattice_holds_only_pieces_and_the_chances_of_all_ways():
    processor = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    vocabulary = Vocabulary(processor)
    words = ["▁then", "▁a漢", "▁often"]
    lattice = vocabulary.lattice(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum([len(w) for w in words]))
    weight = {processor.id_to_piece(int(i)): math.exp(s) for i, s in zip(vocabulary.ids, vocabulary.scores) if i >= 0}

    def total(text):
        """The weight of all ways to cut a text."""
        return sum((weight.get(text[:n]) or (n == 1) * math.exp(-25)) * total(text[n:]) for n in range(1, len(text) + 1)) if text else 1

    steps = [(word[at:], n) for word in words for at in range(len(word)) for n in range(1, len(word) - at + 1)
             if n == 1 or word[at:at + n] in weight]
    assert len(lattice.size) == len(steps) == lattice.count.sum()
    held = [int(step) for low, n in zip(lattice.first, lattice.count) for step in range(low, low + n)]
    assert lattice.size[held].tolist() == [n for _, n in steps]
    wanted = [(weight.get(rest[:n]) or math.exp(-25)) * total(rest[n:]) / total(rest) for rest, n in steps]
    assert np.allclose(lattice.chance[held], wanted, rtol=1e-5)
