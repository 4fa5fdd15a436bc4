"""Word-count scores against a plain version; the attention model by its own gradient, by sums of chances, and by held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolog.llm import attention_lm as lm
from aerolog.llm import language_scores

LEARN = "crc32(string(doc_id)) % 10 != 0"


def test_word_totals_lie_in_few_rows_in_the_order_of_the_words(spark, monkeypatch):
    """One row for every word would take several times the disk of the texts."""
    monkeypatch.setattr(language_scores, "CHUNK_BYTES", 20_000)
    rows = [(i, i % 3 > 0, " ".join(f"w{i * 7 % 50 + j}" for j in range(500))) for i in range(60)] + [(60, True, None)]
    chunks = language_scores.packed(spark.createDataFrame(rows, "key long, learns boolean, text string").coalesce(2), language_scores.load_ranks())
    totals = language_scores.word_totals(chunks)
    counts = Counter(word for _, learns, text in rows if learns and text for word in text.split())
    assert totals.agg(F.sum("own")).first()[0] == len(counts)
    found = {}
    for r in totals.orderBy("chunk", "range").collect():
        found.setdefault(r["chunk"], []).extend(r["totals"])
    packed = chunks.collect()
    assert len(packed) > 2 and totals.count() < sum(len(r["words"]) for r in packed) / 4
    for r in packed:
        words = [word for key in r["keys"] for word in (rows[key][2] or "").split()]
        assert [found[r["chunk"]][place] for place in r["at"]] == [counts[word] for word in words]


def test_held_out_text_in_order_is_likelier_than_shuffled(spark):
    """Sentences made up from a few fixed patterns: the model must learn what follows what, which word counts can't."""
    draw = random.Random(4)
    nouns, verbs = ["cat", "dog", "bird", "child"], ["sees", "hears", "likes", "finds"]
    def text():
        return " ".join(f"the {draw.choice(nouns)} {draw.choice(verbs)} a {draw.choice(nouns)} ." for _ in range(30))
    rows = [(i, text()) for i in range(600)]
    for i in range(600, 640):
        ordered = text()
        mixed = ordered.split(" ")
        draw.shuffle(mixed)
        rows += [(i, ordered), (i + 1000, " ".join(mixed))]
    found = {r["doc_id"]: r for r in language_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", F.col("doc_id") < 600).collect()}
    for i in range(600, 640):
        assert found[i]["score"] > found[i]["base_score"] and found[i]["score"] > found[i + 1000]["score"]


def test_rounds_train_on_every_window_of_learning_texts_once():
    """Also where there are millions: two texts in three are to learn from, of 5 to 3000 words with one subword each."""
    draw = np.random.default_rng(3)
    lengths = draw.integers(5, 3000, 300)
    row = {"lengths": lengths, "learns": np.arange(300) % 3 > 0, "at": draw.integers(0, 900, lengths.sum()), "n_pieces": np.ones(900, int), "pieces": np.arange(900)}
    symbols = lm.symbols_from(np.ones(901))
    rounds = [[x for part in language_scores.learning_windows(row, symbols, turn) for x in lm.batches([part])] for turn in range(language_scores.ROUNDS)]
    found = sorted(inputs.tobytes() + told.tobytes() for own in rounds for batch in own for inputs, told in zip(*batch))
    texts = [np.append(ids, 900) for ids in np.split(row["at"], np.cumsum(lengths)[:-1])]
    wanted = [lm.windows(symbols.of[text]) for text, learns in zip(texts, row["learns"]) if learns]
    assert found == sorted(x.tobytes() + y.tobytes() for inputs, told in wanted for x, y in zip(inputs, told))
    sizes = [sum(len(told) for _, told in own) for own in rounds]
    assert max(sizes) - min(sizes) <= 1


def test_windows_of_many_texts_are_those_of_each():
    draw = np.random.default_rng(6)
    texts = [np.append(draw.integers(0, 900, n), 900) for n in [0, 15, 16, 31, 0, *draw.integers(0, 80, 400)]]
    inputs, told = (np.concatenate(x) for x in zip(*map(lm.windows, texts)))
    for first, step in ((0, 1), (0, 2), (1, 2)):
        found = lm.windows(np.concatenate(texts), np.array([len(text) for text in texts]), first, step)
        assert np.array_equal(found[0], inputs[first::step]) and np.array_equal(found[1], told[first::step])


@pytest.fixture(scope="module")
def small_model():
    draw = np.random.default_rng(1)
    weights = lm.fresh(draw.integers(0, 3, (lm.SYMBOLS, lm.SYMBOLS)).astype(float))
    return {name: (value + draw.normal(size=value.shape) * 0.1).astype(np.float64) for name, value in weights.items()}


def test_every_symbol_is_told_once_and_chances_sum_to_one(small_model):
    text = np.arange(40)
    inputs, told = lm.windows(text)
    assert told[told >= 0].tolist() == text.tolist()
    at = [np.where(told == 20, s, -1) for s in range(lm.SYMBOLS)]
    window = np.flatnonzero((told == 20).any(axis=1))
    total = sum(math.exp(lm.log_chances(small_model, inputs[window], t[window])[0]) for t in at)
    assert abs(total - 1) < 1e-4


def test_later_symbols_do_not_change_earlier_chances(small_model):
    one, other = np.arange(40), np.r_[np.arange(32), np.arange(100, 107), 39]
    (x1, y1), (x2, y2) = lm.windows(one), lm.windows(other)
    assert np.allclose(lm.log_chances(small_model, x1, y1)[:2], lm.log_chances(small_model, x2, y2)[:2])


def test_gradient(small_model):
    inputs, told = lm.windows(np.random.default_rng(2).integers(0, lm.SYMBOLS, 50))
    found = lm.slopes(small_model, inputs, told)
    for name, slope in found.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (0.01, -0.01):
            moved = small_model | {name: small_model[name].copy()}
            moved[name][at] += step
            losses.append(-lm.log_chances(moved, inputs, told).sum() / 50)
        assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 0.02 * abs(slope[at]) + 1e-4, name
