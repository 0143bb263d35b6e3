"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

A word enters the network as its own learned vector beside the mean of the vectors of its letter
triples, so a changed spelling still looks like the word. The network reads overlapping windows
of the whole text in both directions; attention decides which words count, and a document is as
toxic as its most toxic window. The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import Words, grams, mix, release, run_lengths, slices, spell, split_words

WINDOW, STEP = 64, 54
BUCKETS = 1 << 14
VECTOR, HIDDEN = 8, 8
#: At most so many labelled documents of each class are used for training.
TRAINING_DOCUMENTS = 1000
STEPS, BATCH, RATE = 200, 128, 0.02

Model = dict[str, np.ndarray]


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(text, label) of at most limit documents for each of the labels 0 and 1, chosen by a hash of doc_id."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id is not null")
    order = F.xxhash64("doc_id")
    few = known.filter("label = 0").orderBy(order, "doc_id").limit(limit).union(known.filter("label = 1").orderBy(order, "doc_id").limit(limit))
    # At most 2 * limit rows of two numbers.
    return documents.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "label").filter("text is not null")


def train_from(sample: DataFrame, seed: int = 0) -> Model:
    """Train on a sample (text, label), which must fit into memory, as labelled_sample's does."""
    rows = sample.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    model = train(rows.column("text"), rows.column("label").to_numpy(), seed)
    del rows
    release()
    return model


def score_toxicity(documents: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """documents with the score (0 to 1) of each whole text; null and empty texts get the network's score for no words."""
    documents = documents.drop(column)
    schema = documents.withColumn(column, F.lit(0.0)).schema
    return documents.mapInArrow(partial(_scored, model=model), schema)


def held_out(doc_id: Column, folds: int, fold: int = 0) -> Column:
    """Whether a document is kept for testing: one in so many, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        scores = pa.array(score_texts(model, batch.column("text")))
        yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    distinct, hashes, ids = distinct_words(words)
    windows, owner = cut_windows(words)
    scores = np.full(len(texts), float(_sigmoid(model["bias"][0])))
    inputs = _project(model, word_inputs(model, word_features(distinct, hashes)))
    best = np.zeros(len(texts))
    for begin in range(0, len(windows), 1024):
        part = windows[begin : begin + 1024]
        np.maximum.at(best, owner[begin : begin + 1024], _sigmoid(forward(model, inputs, ids, part)[0]))
    return np.where(np.diff(words.bounds) > 0, best, scores)


def distinct_words(words: Words) -> tuple[Words, np.ndarray, np.ndarray]:
    """The different words, their hashes, and for each word which of them it is."""
    hashes, first, ids = np.unique(words.hashes(), return_index=True, return_inverse=True)
    return words.pick(first), hashes, ids


def cut_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows (first word, number of words) over all words of all texts, and each one's text."""
    counts = np.diff(words.bounds)
    number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
    owner = np.repeat(np.arange(len(counts)), number)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    # The last window ends with the text, so only short texts have short windows.
    begin = np.minimum(place * STEP, np.maximum(counts[owner] - WINDOW, 0))
    return np.stack([words.bounds[owner] + begin, np.minimum(counts[owner], WINDOW)], axis=1), owner


def word_inputs(model: Model, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    own, triples, counts = features
    letters = np.add.reduceat(model["letters"][triples], np.cumsum(counts) - counts) if len(counts) else np.zeros((0, VECTOR))
    return np.hstack([model["words"][own], letters / counts[:, None]]).astype(np.float32)


def word_features(distinct: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the word table; rows of the letter table for all words end to end, and how many each word has."""
    byte, word, place = spell(distinct)
    keys, ends = grams(byte, place, 3)
    bucket = np.uint64(BUCKETS)
    return (hashes % bucket).astype(int), (mix(keys) % bucket).astype(int), np.bincount(word[ends], minlength=len(distinct.start))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def forward(model: Model, inputs: list[np.ndarray], ids: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple:
    """The score before the last sigmoid for each window; with keep, also what backward needs."""
    length = int(windows[:, 1].max(initial=0))
    steps = np.arange(length)
    real = steps[:, None] < windows[:, 1]
    token = ids[np.where(real, windows[:, 0] + steps[:, None], windows[:, 0])]
    ragged = not real.all()
    states = np.zeros((length, len(windows), 2 * HIDDEN), np.float32)
    kept = []
    for way in range(2):
        state = np.zeros((len(windows), HIDDEN), np.float32)
        own = slice(way * HIDDEN, (way + 1) * HIDDEN)
        for t in steps[::-1] if way else steps:
            x, back = np.take(inputs[way], token[t], axis=0), state @ model["recurrent"][way]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * back[:, 2 * HIDDEN :])
            after = new + update * (state - new)
            if ragged:
                after = np.where(real[t][:, None], after, state)
            if keep:
                kept.append((way, t, state, back, gates, new))
            states[t][:, own] = state = after
    logits = states @ model["attention"]
    logits = np.where(real, logits, -np.inf) if ragged else logits
    share = np.exp(logits - logits.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    score = pooled @ model["output"] + model["bias"][0]
    return score, (token, real, states, share, pooled, kept)


def backward(model: Model, inputs: list[np.ndarray], memory: tuple, slope: np.ndarray) -> tuple[Model, list[np.ndarray]]:
    """Gradients of the network and of its inputs; slope is the loss's gradient by each window's score."""
    token, real, states, share, pooled, kept = memory
    grad = {"output": pooled.T @ slope, "bias": np.array([slope.sum()]), "recurrent": np.zeros_like(model["recurrent"])}
    by_pooled = slope[:, None] * model["output"]
    by_logit = share * (np.einsum("tbh,bh->tb", states, by_pooled) - (pooled * by_pooled).sum(axis=1))
    grad["attention"] = np.einsum("tb,tbh->h", by_logit, states)
    by_states = share[:, :, None] * by_pooled + by_logit[:, :, None] * model["attention"]
    by_tokens = np.zeros((2, *token.shape, 3 * HIDDEN), np.float32)
    carried = [np.zeros((len(slope), HIDDEN), np.float32) for _ in range(2)]
    for way, t, state, back, gates, new in reversed(kept):
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        total = by_states[t][:, way * HIDDEN : (way + 1) * HIDDEN] + carried[way]
        on = real[t][:, None]
        active = total * on
        by_new = active * (1 - update) * (1 - new * new)
        by_gates = np.hstack([active * (state - new), by_new * back[:, 2 * HIDDEN :]]) * gates * (1 - gates)
        by_back = np.hstack([by_gates, by_new * reset])
        grad["recurrent"][way] += state.T @ by_back
        by_tokens[way, t] = np.hstack([by_gates, by_new])
        carried[way] = np.where(on, total * update, total) + by_back @ model["recurrent"][way].T
    by_inputs = []
    order = np.argsort(token, axis=None, kind="stable")
    heads = np.flatnonzero(np.r_[True, np.diff(token.reshape(-1)[order]) > 0])
    for way in range(2):
        total = np.zeros_like(inputs[way])
        total[token.reshape(-1)[order][heads]] = np.add.reduceat(by_tokens[way].reshape(-1, 3 * HIDDEN)[order], heads)
        by_inputs.append(total)
    return grad, by_inputs


def new_model(seed: int) -> Model:
    random = np.random.default_rng(seed)
    shapes = {"words": (BUCKETS, VECTOR), "letters": (BUCKETS, VECTOR), "input": (2, 2 * VECTOR, 3 * HIDDEN), "recurrent": (2, HIDDEN, 3 * HIDDEN), "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,)}
    # Small word vectors at first, so words that training never meets say little.
    model = {name: random.normal(0, 0.03 if shape[0] == BUCKETS else 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    return model | {"gate": np.zeros((2, 3 * HIDDEN), np.float32), "bias": np.zeros(1, np.float32)}


def train(texts: pa.ChunkedArray, labels: np.ndarray, seed: int = 0) -> Model:
    """Learn from whole texts: in each round a text is represented by the window that now scores highest.

    Both classes weigh the same. Without rows of both classes the model gives every text the share of label 1,
    or 0 without any rows.
    """
    model = new_model(seed)
    words = split_words(texts)
    windows, owner = cut_windows(words)
    labels = np.asarray(labels, np.float32)
    if len(np.unique(labels[np.unique(owner)])) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        return model | {"output": np.zeros_like(model["output"]), "bias": np.array([30 * (2 * share - 1)], np.float32)}
    distinct, hashes, ids = distinct_words(words)
    own, triples, counts = features = word_features(distinct, hashes)
    first_triple = np.cumsum(counts) - counts
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    random = np.random.default_rng(seed)
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in model.items()}
    step = 0
    while step < STEPS:
        chance = random.random(len(windows))
        if step:
            inputs = _project(model, word_inputs(model, features))
            chance = np.concatenate([forward(model, inputs, ids, windows[i : i + 1024])[0] for i in range(0, len(windows), 1024)])
        order = np.lexsort((chance, owner))
        best = order[np.r_[np.diff(owner[order]) > 0, True]]
        random.shuffle(best)
        for begin in range(0, len(best), BATCH):
            chosen = best[begin : begin + BATCH]
            rows = windows[chosen]
            used = np.unique(np.concatenate([ids[a : a + n] for a, n in rows]))
            place = np.zeros(len(own), np.int64)
            place[used] = np.arange(len(used))
            row, nth = run_lengths(counts[used])
            at = triples[first_triple[used][row] + nth]
            letters = np.add.reduceat(model["letters"][at], np.cumsum(counts[used]) - counts[used]) / counts[used, None]
            vectors = np.hstack([model["words"][own[used]], letters]).astype(np.float32)
            inputs = _project(model, vectors)
            score, memory = forward(model, inputs, place[ids], rows, keep=True)
            slope = ((_sigmoid(score) - labels[owner[chosen]]) * weight[owner[chosen]] / len(rows)).astype(np.float32)
            grad, by_inputs = backward(model, inputs, memory, slope)
            grad["input"] = np.stack([vectors.T @ g for g in by_inputs])
            grad["gate"] = np.stack([g.sum(axis=0) for g in by_inputs])
            by_vectors = sum(g @ w.T for g, w in zip(by_inputs, model["input"]))
            grad["words"], grad["letters"] = np.zeros_like(model["words"]), np.zeros_like(model["letters"])
            np.add.at(grad["words"], own[used], by_vectors[:, :VECTOR])
            np.add.at(grad["letters"], at, (by_vectors[:, VECTOR:] / counts[used, None])[row])
            step += 1
            for name, g in grad.items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                model[name] -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def _project(model: Model, vectors: np.ndarray) -> list[np.ndarray]:
    return [vectors @ w + b for w, b in zip(model["input"], model["gate"])]
