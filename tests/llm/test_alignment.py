"""Alignment of two tokenizers: sparse products, and whole texts against a plain version with the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from texts import ODD_TEXTS, by_id, documents
from tokenizers import Tokenizer

from ephyslake.llm import alignment as al
from ephyslake.llm.tables import read_vocabulary


def test_products_match_dense_matrices():
    random = np.random.default_rng(3)
    for size in (0, 1, 40):
        a_ends, b_ends = (np.unique(np.append(random.integers(1, size + 1, size // 3), size)) if size else np.zeros(0, int) for _ in "ab")
        dense = lambda ends: np.array([np.isin(np.arange(size), np.arange(*of)) for of in zip([0, *ends[:-1]], ends)], int).reshape(len(ends), size)
        links = dense(a_ends) @ dense(b_ends).T
        rows, columns, values = al.overlaps(a_ends, b_ends)
        assert [*zip(rows, columns, values)] == [(i, j, links[i, j]) for i, j in np.argwhere(links)]
        group = lambda end: sum(e < end for e in set(a_ends) & set(b_ends))
        want = [(i, j) for i, a in enumerate(a_ends) for j, b in enumerate(b_ends) if group(a) == group(b)]
        assert [*zip(*al.shared_groups(a_ends, b_ends))] == want


def _byte_letters():
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _plain(texts):
    """The same columns, token by token."""
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=read_vocabulary("piece_bpe_32k.model"))
    letters = _byte_letters()
    rows, holding = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        sides = [[(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in a], []]
        for i in b:
            name = pieces.id_to_piece(i)
            sides[1].append((i, bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()))
        if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in sides):
            rows.append(((0, 0, 0), [], ""))
            continue
        spans = []
        for side in sides:
            end, of = 0, []
            for i, token in side:
                of.append((i, end, end := end + len(token)))
            spans.append(of)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= cut) for side in spans) for low, cut in zip([0, *cuts], cuts)]
        holding.update(set(links))
        rows.append(((len(a), len(b), len(cuts)), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (i, _), count in holding.items():
        best[i] = max(best[i], count)
    return [(*sizes, len(links), sum(holding[p] == best[p[0]] for p in links), sum(holding[p] for p in links), digest) for sizes, links, digest in rows]


def test_texts_match_a_plain_version(spark):
    # Made-up texts; the last ones hold a special token's name, a sign that one side reads as a space, and control characters.
    texts = [text and text[:900] for text in ODD_TEXTS] + ["<|endoftext|> </s> <0x41>", "low▁line", "a\0b\tc\r\n d", "  two  spaces ", "It's 1234567 naïve déjà-vu!!"]
    vocabularies = read_vocabulary("byte_bpe_50k.tiktoken"), read_vocabulary("piece_bpe_32k.model")
    found = by_id(al.align_tokenizers(documents(spark, texts).repartition(3), *vocabularies))
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert [tuple(found[i + 1][name] for name in names) for i in range(len(texts))] == _plain(texts)
    assert al.align_tokenizers(documents(spark, []), *vocabularies).collect() == []
    # One text of a single long word.
    assert al.align_tokenizers(documents(spark, ["ab" * 200_000]), *vocabularies).first()["n_links"] > 0
