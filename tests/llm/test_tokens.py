"""Sequence packing, piece encoding and text probabilities against the tokenizer libraries and plain versions."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import LOWER, ODD_TEXTS, WORD, by_id, documents

from ephyslake.llm import language, lattice, packing, pieces
from ephyslake.llm.tables import read_vocabulary


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_vocabulary("piece_bpe_32k.model")


def test_pieces_hold_every_token_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, "an <|endoftext|> inside"]
    docs = packing.tokenized_pieces(documents(spark, texts), read_vocabulary("byte_bpe_50k.tiktoken"), room=256)
    rows = packing.pack_pieces(docs, room=256, group_pieces=100).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((row for row in rows if row["doc_id"] == i + 1), key=lambda row: row["piece"])
        ends = np.cumsum([row["length"] for row in own])
        assert ends[-1] == len(ids) and [row["start"] for row in own] == [0, *ends[:-1]]
        assert all(row["ids_crc32"] == zlib.crc32(ids[row["start"] : end].tobytes()) for row, end in zip(own, ends, strict=True))
    sequences = {}
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 256
    assert len(sequences) <= -(-sum(row["length"] for row in rows) // 256) + 1
    assert packing.pack_pieces(packing.tokenized_pieces(documents(spark, []), read_vocabulary("byte_bpe_50k.tiktoken"), 256), 256).count() == 0


def test_local_search_beats_best_fit():
    """Best fit needs four bins here: 6+3, 5+4 and so on leave room that only an exchange uses."""
    sizes = [6, 5, 5, 4, 4, 3, 3]
    bins = packing.pack(sizes, 10)
    assert len(bins) == 3 and sorted(i for items in bins for i in items) == list(range(7))
    assert all(sum(sizes[i] for i in items) <= 10 for items in bins)


def test_encoding_equals_the_library(spark, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD_TEXTS, "  two blanks", "end  ", " ", "%   €x"]
    encoded = pieces.encode_documents(documents(spark, texts), model)
    found = by_id(encoded)
    assert all(found[i + 1]["ids"] == library.encode(text or "") for i, text in enumerate(texts))
    assert all(row["restored"] for row in found.values())
    decoded = by_id(pieces.decode_documents(encoded.select("doc_id", "ids"), model))
    assert all(decoded[i + 1]["text"] == (text or "") for i, text in enumerate(texts))
    assert pieces.encode_documents(documents(spark, []), model).count() == 0


def test_long_words_are_encoded_like_others(model, monkeypatch):
    """Chinese text, encoded data, one letter again and again, and a mixture, all without blanks."""
    import sentencepiece

    vocabulary = lattice.Vocabulary.from_model(model)
    rng = np.random.default_rng(5)
    letters = ["".join(map(chr, range(0x4E00, 0x5200))), "abcdefghijklmnopqrstuvwxyzABCXYZ0189+/", "a", "the中文ingéa--==012😀"]
    words = ["".join(rng.choice(list(some), size)) for some in letters for size in (101, 350)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*words, "".join(rng.choice(list(letters[1]), 200_000))]
    assert all(ids.tolist() == library.encode(text) for ids, text in zip(pieces.encode_texts(texts, vocabulary), texts, strict=True))

    weights = np.log(rng.dirichlet(np.ones(vocabulary.size)))
    alone = *lattice.best_pieces(words, vocabulary), lattice.log_likelihoods(words, vocabulary, weights)
    monkeypatch.setattr(lattice, "LONG", 1000)
    together = *lattice.best_pieces(words, vocabulary), lattice.log_likelihoods(words, vocabulary, weights)
    assert all(one == pytest.approx(other) for one, other in zip(alone, together, strict=True))


def cuts(word, known):
    """Every way to cut a word into known pieces and single characters."""
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if end == 1 or word[:end] in known:
            for rest in cuts(word[end:], known):
                yield (word[:end], *rest)


def ids_of(cut, vocabulary, known):
    """Ids of the parts, characters that are no piece in bytes."""
    return [i for part in cut for i in ([known[part]] if part in known else vocabulary.byte_ids[list(part.encode())])]


def segmentations(word, vocabulary, weights):
    """Log weight of every way to cut a word into pieces."""
    known = {vocabulary.texts[i]: i for i in vocabulary.ids}
    return [sum(weights[i] for i in ids_of(cut, vocabulary, known)) for cut in cuts(word, known)]


def test_lattice_sums_and_maxima(model):
    vocabulary = lattice.Vocabulary.from_model(model)
    weights = np.log(np.random.default_rng(3).dirichlet(np.ones(vocabulary.size)))
    words = ["▁there", "▁ñandú", "▁", "▁😀x", "▁there", ""]
    found = lattice.log_likelihoods(words, vocabulary, weights)
    assert found == pytest.approx([np.logaddexp.reduce(segmentations(word, vocabulary, weights)) for word in words])
    ids, begins = lattice.best_pieces(words[:1], vocabulary)
    scores = np.zeros(vocabulary.size)
    scores[vocabulary.ids] = vocabulary.scores
    assert scores[ids[: begins[1]]].sum() == pytest.approx(max(segmentations("▁there", vocabulary, scores)))


def test_text_probabilities(spark, model, monkeypatch):
    monkeypatch.setattr(language, "COMMON_WORDS", 40)
    docs = documents(spark)
    found = by_id(language.score_documents(docs, F.col("doc_id") % 3 != 0, model))
    tokens = [[*WORD.findall((text or "").translate(LOWER)), "\n"] for text in ODD_TEXTS]
    counts = Counter(token for i, own in enumerate(tokens) if (i + 1) % 3 for token in own)
    total, below = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, own in enumerate(tokens):
        row = found[i + 1]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / below) for t in own))
        assert row["held_out"] == ((i + 1) % 3 == 0) and row["score"] < 0
    assert language.score_documents(documents(spark, []), F.col("doc_id") > 0, model).count() == 0


def test_scores_are_those_of_all_segmentations(spark, model):
    """Weights counted and probabilities summed by listing every segmentation."""
    vocabulary = lattice.Vocabulary.from_model(model)
    texts = ["the cat ñ1", "Cat the there", "dog €", "then", None]
    known = {vocabulary.texts[i]: i for i in vocabulary.ids}
    scores = {vocabulary.texts[i]: score for i, score in zip(vocabulary.ids, vocabulary.scores, strict=True)}
    counts = np.full(vocabulary.size, 0.1)
    for word in " ".join(texts[:2]).lower().split():
        best = max(cuts("▁" + word, known), key=lambda cut: sum(scores.get(part, min(scores.values()) - 10) for part in cut))
        np.add.at(counts, ids_of(best, vocabulary, known), 1)
    counts[0] = 2.1
    weights = np.log10(counts / counts.sum())
    found = by_id(language.score_documents(documents(spark, texts), F.col("doc_id") < 3, model))
    for i, text in enumerate(texts):
        words = [10.0 ** np.array(segmentations("▁" + word, vocabulary, weights)) for word in (text or "").lower().split()]
        assert found[i + 1]["score"] == pytest.approx(weights[0] + sum(math.log10(ways.sum()) for ways in words))
