import math
import random

import numpy as np
from llm.corpus_rows import ODD, prose, table

from airstate.llm.pieces import PieceCodec, Vocabulary, decoded, default_model, encoded, load_vocabulary


def small_codec(seed):
    rng = random.Random(seed)
    pieces = sorted({"".join(rng.choice("ab é") for _ in range(rng.randrange(1, 5))) for _ in range(25)})
    n = len(pieces)
    scores = [-rng.random() * 9 for _ in pieces] + [0.0] * 256
    return PieceCodec(Vocabulary(pieces + [None] * 256, scores, list(range(n, n + 256))))


def best_score(codec, text):
    """The highest total score over all ways to cut ``text``, tried one by one."""
    known = {p.encode(): s for p, s in zip(codec.vocabulary.pieces, codec.vocabulary.scores) if p}
    best = [0.0] + [-math.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            score = known.get(text[start:end], codec.byte_score if end - start == 1 else -math.inf)
            best[end] = max(best[end], best[start] + score, best[start] + (codec.byte_score if end - start == 1 else -math.inf))
    return best[-1]


def test_encoding_has_the_highest_score_and_comes_back():
    rng = random.Random(3)
    for seed in range(20):
        codec = small_codec(seed)
        worth = lambda i: codec.vocabulary.scores[i] if codec.vocabulary.pieces[i] else codec.byte_score
        for _ in range(20):
            text = "".join(rng.choice("ab éx") for _ in range(rng.randrange(1, 30)))
            ids = codec.encode([text])[0].tolist()
            assert codec.decode(ids) == text
            assert math.isclose(sum(map(worth, ids)), best_score(codec, b" " + text.encode()), abs_tol=1e-9)


def test_trie_finds_every_piece_and_nothing_else():
    codec = PieceCodec(load_vocabulary(default_model()))
    pieces = {p.encode(): i for i, p in enumerate(codec.vocabulary.pieces) if p}

    def look_up(word):
        state = np.zeros(1, np.int64)
        for code in word:
            _, state = codec.trie.step(state, np.array([code]))
            if not len(state):
                return None
        found, value = codec.trie.values(state)
        return int(value[0]) if found[0] else None

    for word in list(pieces)[::37]:
        assert look_up(word) == pieces[word]
        assert look_up(word[:-1]) == pieces.get(word[:-1]) and look_up(word + b"~q") is None


def test_texts_come_back_unchanged(spark):
    texts = ODD + [prose(1, 300), "x" * 5000, "  two  blanks ", "日本語 и русский 🙂", "\x00\x01"]
    rows = encoded(table(spark, texts), default_model())
    got = {r.doc_id: r for r in rows.collect()}
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in got.values())
    assert {r.doc_id: r.text for r in decoded(rows, default_model()).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert not got[0].pieces and encoded(table(spark, texts).where("false"), default_model()).count() == 0


def test_long_texts_without_a_blank():
    rng = random.Random(5)
    for seed in range(8):
        codec = small_codec(seed)
        worth = lambda i: codec.vocabulary.scores[i] if codec.vocabulary.pieces[i] else codec.byte_score
        text = "".join(rng.choice("abéxyz") for _ in range(400))
        ids = codec.encode([text])[0].tolist()
        assert codec.decode(ids) == text
        assert math.isclose(sum(map(worth, ids)), best_score(codec, b" " + text.encode()), abs_tol=1e-6)
