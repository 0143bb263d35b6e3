"""The trained models and text measures: gradients, held-out accuracy and counts on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from slotwise.llm import perplexity, perspectives, quality, secret_forest, spelling, suffix_tree, toxicity
from slotwise.llm.words import split_words


@pytest.fixture(scope="module")
def labelled(words):
    """Made-up texts; half of them, with label 1, hold the word "vile" about every 20 words."""
    return [words(90) if i % 2 else " ".join("vile" if k % 20 == 3 else w for k, w in enumerate(words(90).split())) for i in range(300)], np.array([1 - i % 2 for i in range(300)])


def test_recurrent_gradients():
    model = {name: value.astype(np.float64) for name, value in toxicity.new_model(1).items()}
    random_ = np.random.default_rng(0)
    vectors, ids = random_.normal(size=(6, 2 * toxicity.VECTOR)), np.array([0, 1, 2, 3, 4, 5, 1, 2])
    windows, inputs = np.array([[0, 5], [5, 3]]), toxicity._project(model, vectors)
    _, memory = toxicity.forward(model, inputs, ids, windows, keep=True)
    grad, by_inputs = toxicity.backward(model, inputs, memory, np.ones(2))

    def slope(array: np.ndarray, at: tuple) -> float:
        ends = []
        for change in (1e-2, -2e-2):
            array[at] += change
            ends.append(toxicity.forward(model, inputs, ids, windows)[0].sum())
        array[at] += 1e-2
        return (ends[0] - ends[1]) / 2e-2

    for array, own, at in [(model["recurrent"], grad["recurrent"], (0, 2, 3)), (model["recurrent"], grad["recurrent"], (1, 1, 20)), (model["attention"], grad["attention"], (4,)), (inputs[0], by_inputs[0], (1, 5)), (inputs[1], by_inputs[1], (2, 17))]:
        assert slope(array, at) == pytest.approx(own[at], rel=0.05, abs=2e-3)


def test_classifiers_learn_held_out_texts(spark, labelled, odd_documents, no_documents):
    texts, labels = labelled
    known, test = pa.chunked_array([pa.array(texts[:200])]), pa.array(texts[200:])
    model = toxicity.train(known, labels[:200])
    assert ((toxicity.score_texts(model, test) >= 0.5) == labels[200:]).mean() > 0.95
    long = pa.array([" ".join(texts[1::2]), " ".join(texts[1::2]) + " " + texts[0]])
    assert toxicity.score_texts(model, long)[1] > 0.5
    # Made-up noise at the end of a third of the words of the texts with label 0.
    noisy = [t if y else " ".join(w + "***" * (k % 3 == 0) for k, w in enumerate(t.split())) for t, y in zip(texts, labels)]
    vectors = quality.train(pa.chunked_array([pa.array(noisy[:200])]), labels[:200])
    assert ((quality.score_texts(vectors, pa.array(noisy[200:])) >= 0.5) == labels[200:]).mean() > 0.95
    for scored in (toxicity.score_toxicity(odd_documents, model, "score"), quality.score_quality(odd_documents, vectors, "score")):
        assert scored.filter("score between 0 and 1").count() == 8
    assert toxicity.score_toxicity(no_documents, model).count() == quality.score_quality(no_documents, vectors).count() == 0


def test_suffix_tree_scores(spark, no_documents):
    pick = random.Random(1)
    text = lambda: " ".join(f"A{pick.randrange(9)} then b{pick.randrange(9)}" for _ in range(40))
    rows = [(i, text()) for i in range(200)] + [(None, None), (201, ""), (202, "never seen")]
    scored = {r.doc_id: r for r in suffix_tree.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    training = [(t or "").lower().split() for i, t in rows if i is None or not scored[i].held_out]
    counts = Counter(w for t in training for w in [*t, "\n"])
    total, kinds = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        row = scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row.base_score == pytest.approx(base)
    # "then" always follows a word with a, so contexts help the held-out texts.
    assert all(r.score > r.base_score + 5 for r in scored.values() if r.n_tokens > 9)
    assert suffix_tree.score_documents(no_documents).count() == 0


def test_suffix_tree_is_the_same_for_any_grouping(spark, words, monkeypatch):
    rows = spark.createDataFrame([(i, words(30) + " then comes " + words(30)) for i in range(60)], "doc_id long, text string")
    one = {r.doc_id: r.score for r in suffix_tree.score_documents(rows).collect()}
    monkeypatch.setattr(suffix_tree, "GROUP_BYTES", 6000)
    assert {r.doc_id: r.score for r in suffix_tree.score_documents(rows).collect()} == pytest.approx(one)


def test_suffix_tree_sends_few_bytes_for_each_run(monkeypatch):
    sent = []
    deal = suffix_tree._deal
    monkeypatch.setattr(suffix_tree, "_deal", lambda *given: sent.append((len(given[1]), deal(*given))) or sent[-1][1])
    pick = random.Random(3)
    texts = pa.array([" ".join(f"w{pick.randrange(3000)}" for _ in range(500)) for _ in range(400)])  # made-up words
    batch = pa.record_batch({"doc_id": pa.array(range(400)), "held_out": pa.array([False] * 400), "text": texts})
    (group,) = suffix_tree._pack_texts(iter([batch]))
    group = group.append_column("part", pa.array([0]))
    (words,) = suffix_tree._count_words(iter([group]), 63)
    answers = pa.concat_tables(suffix_tree._add_up(pa.table(words.slice(i, 1).to_pydict()), 1, 63) for i in range(words.num_rows))
    pairs = suffix_tree._count_runs(pa.Table.from_batches([group]), answers.filter(pc.is_valid(answers["part"])), 2, 63)
    text_words = [text.split() for text in texts.to_pylist()]
    assert sent[-1][0] == len({pair for own in text_words for pair in zip(own, own[1:])})
    assert sum(map(len, pairs["runs"].to_pylist())) < 6 * sent[-1][0]


def test_text_counts_match_a_plain_count():
    texts = ["a b c d e x a b c d e", "a\na\n \n a\na", "é# *ü\n\n", "", None, "q " * 7, "one two three four"]
    found = perplexity.text_counts(pa.array(texts), split_words(pa.array(texts), lower=False))
    for i, text in enumerate(t or "" for t in texts):
        tokens = text.split()
        runs = [tuple(tokens[k : k + 5]) for k in range(len(tokens) - 4)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.split()]
        expected = [len(tokens), sum(map(len, tokens)), sum(c in perplexity.SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated)]
        assert [int(found[name][i]) for name in perplexity.COUNTS] == expected


def test_perplexity_band_rejects_noise(spark, words, odd_documents, no_documents):
    noise = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))
    rows = [(i, "en", words(60)) for i in range(80)] + [(90, "en", " ".join(noise[k : k + 9] for k in range(0, 270, 9))), (91, None, words(60))]
    judged = {r.doc_id: r for r in perplexity.judge_documents(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert not judged[90].base_failed and not judged[90].kept and sum(r.kept for r in judged.values()) >= 79
    assert perplexity.judge_documents(odd_documents).count() == 8 and perplexity.judge_documents(no_documents).count() == 0


def test_perplexity_counts_rare_runs(spark, words, monkeypatch):
    rows = [(i, ["en", "de", None][i % 3], words(60) + (" ßo rare" if i % 7 == 0 else "")) for i in range(60)] + [(60, "fr", words(40)), (61, "de", "éàü " * 12)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    every = {r.doc_id: r.perplexity for r in perplexity.judge_documents(documents).collect()}
    monkeypatch.setattr(spelling, "RAREST", 1e-2)  # most runs are rarer
    assert {r.doc_id: r.perplexity for r in perplexity.judge_documents(documents).collect()} == pytest.approx(every)
    # Made-up damage: a byte that isn't valid UTF-8 in every text.
    broken = documents.withColumn("text", F.expr("cast(concat(cast(text as binary), X'20FF') as string)"))
    assert all(r.perplexity > 1 for r in perplexity.judge_documents(broken).collect())


def test_every_speaker_becomes_the_assistant(spark):
    # A made-up conversation.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bob", "hello"), (1, 3, "ann", None), (2, 0, "system", "x"), (None, None, None, "alone")]
    found = {(r.conv_id, r.assistant): r for r in perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (None, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == "<|system|>\nbe kind<|end|>\n<|assistant|>\nhi < |end|><|end|>\n<|user bob|>\nhello<|end|>\n<|assistant|>\n<|end|>\n"
    assert [ann.text[s.start : s.end] for s in ann.learned] == ["hi < |end|><|end|>\n", "<|end|>\n"]


def test_long_conversations_are_joined_from_ranges_of_turns(spark, monkeypatch):
    # A made-up conversation, with turns that are missing, negative or shared.
    monkeypatch.setattr(perspectives, "TURNS", 3)
    monkeypatch.setattr(perspectives, "PART_CHARS", 120)
    rows = [(1, turn, "ab"[i % 2], f"message {i:02}") for i, turn in enumerate([None, None, -4, -1, 0, 0, *range(1, 20)])]
    found = perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    for speaker in "ab":
        parts = sorted((r for r in found if r.assistant == speaker), key=lambda r: r.part)
        heads = ["<|assistant|>" if role == speaker else f"<|user {role}|>" for _, _, role, _ in rows]
        assert "".join(r.text for r in parts) == "".join(f"{head}\n{row[3]}<|end|>\n" for head, row in zip(heads, rows))
        assert len(parts) > 4 and "".join(r.text[s.start : s.end] for r in parts for s in r.learned) == "".join(f"{row[3]}<|end|>\n" for row in rows if row[2] == speaker)


def test_forest_keeps_keys_and_drops_long_words(spark, odd_documents, no_documents):
    # Made-up keys beside long words.
    pick = random.Random(5)
    key = lambda: "".join(pick.choice("ABCDEFGHJKLMNPQR23456789") for _ in range(20))
    rows = [(i, f"set token = {key()} now" if i % 2 else "an understandingunderstanding word", "src") for i in range(60)]
    candidates = secret_forest.find_candidates(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["understanding"])
    forest = secret_forest.train_forest(candidates.filter("doc_id < 40").withColumn("label", F.col("doc_id") % 2))
    assert sorted(r.doc_id for r in secret_forest.confirmed(candidates.filter("doc_id >= 40"), forest).collect()) == list(range(41, 60, 2))
    assert secret_forest.find_candidates(odd_documents, []).count() == secret_forest.find_candidates(no_documents, []).count() == 0
