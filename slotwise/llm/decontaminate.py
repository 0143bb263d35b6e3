"""Benchmark decontamination: find the test items that training documents contain.

The test items form a BM25 inverted index, cut into blocks of neighbouring entries that know
the largest weight of each of their words. Every passage of every document is a query. As in
block-max WAND, the common words that cannot reach the threshold together open no posting list,
and only blocks whose largest weights can reach it are scored. What the search retrieves is
then verified: the document must repeat the item's question and its answer, run of words by run.
Letter case and the signs around words make no difference.

Scores are divided by the entry's score for its own text, so 1 means that the passage has all of
its words, whatever its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import Words, run_lengths, slices, split_words, window_hashes

#: Passages have 2 * HALF words and overlap by HALF, so each run of HALF words lies whole in one of them.
HALF = 64
BLOCK = 4
#: So many bounds of half passages and blocks are held at once.
CELLS = 2_000_000
#: So many passages with a block each are scored at once.
PAIRS = 16_384
#: Words in more than this share of the entries are common.
COMMON = 0.3
RUN = 3
K1, B = 1.2, 0.75
#: Test items are indexed in parts of about this many bytes, one part after the other, so a task's index has a bound.
PART_BYTES = 16_000_000


@dataclass
class Index:
    """Postings sorted by term and entry; an entry is a run of up to HALF words of an item."""

    terms: np.ndarray  # sorted word hashes
    table: np.ndarray  # by a hash's last bits: one of the terms that end in them
    crowded: np.ndarray  # and whether there are more
    bound: np.ndarray  # by term: its largest weight in any entry
    common: np.ndarray  # by term: whether many entries have it
    posting: np.ndarray  # term * entries + entry, sorted
    weight: np.ndarray  # by posting
    block_from: np.ndarray  # by term: where its blocks begin
    blocks: np.ndarray  # and how many it has
    block: np.ndarray  # by term and block: the block's number
    block_bound: np.ndarray  # and its largest weight
    item: np.ndarray  # by entry: the row of its item
    item_ids: list
    question: list[np.ndarray]  # by item: hashes of its runs of RUN words
    answer: list[np.ndarray]
    ending: list[np.ndarray]  # runs that end in the answer, with the question's last words before it


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = 0.6, question: float = 0.7, answer: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for each document and test item that it contains.

    items has item_id and text. The answer is the text's last sentence and the question what comes
    before it; an item of one sentence is all question. threshold is the share of the item's BM25
    score that a passage must reach; question and answer are the shares of their runs of three words
    that the document must repeat. The answer's runs are taken alone or with the question's last words before it,
    whichever share is larger, so that an answer of few words isn't one run, all or nothing. Null and empty texts match nothing.
    """
    result = None
    for index in _indexes(items):
        find = partial(_leak_rows, index=index, limits=(threshold, question, answer))
        item_type = items.schema["item_id"].dataType.simpleString()
        doc_type = documents.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {doc_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
        part = documents.select("doc_id", "text").mapInArrow(find, schema)
        result = part if result is None else result.union(part)
    return result


def drop_leaks(documents: DataFrame, items: DataFrame, threshold: float = 0.6, question: float = 0.7, answer: float = 0.5) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    for index in _indexes(items):
        documents = documents.mapInArrow(partial(_clean_rows, index=index, limits=(threshold, question, answer)), documents.schema)
    return documents


def _indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes of all items, part by part; one empty index if there are none."""
    items = items.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield build_index(rows.column("item_id").to_pylist(), rows.column("text").to_pylist())


def question_and_answer(text: str) -> tuple[str, str]:
    """Split before the last sentence; a text of one sentence has no answer."""
    ends = [m.end() for m in re.finditer(r"[.!?:]\s+|\n+", text.rstrip())]
    return (text[: ends[-1]], text[ends[-1] :]) if ends else (text, "")


def plain_words(texts: pa.Array) -> Words:
    """Words of all texts in lower case. Signs end a word, and are words only where they stand alone between spaces."""
    try:
        texts = pc.utf8_lower(texts)
    except pa.ArrowInvalid:  # some bytes are not UTF-8
        texts = pc.utf8_lower(pa.array([t and t.decode(errors="replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string()))
    texts = pc.replace_substring_regex(texts, r"([\pL\pN\pM])[\pP\pS]+", r"\1 ")
    return split_words(pc.replace_substring_regex(texts, r"[\pP\pS]+([\pL\pN\pM])", r" \1"), lower=False)


def build_index(item_ids: list, texts: list[str]) -> Index:
    # Items of like length weigh their words alike, which keeps the bounds of a block close.
    order = sorted(range(len(texts)), key=lambda i: (len(texts[i]), texts[i]))
    item_ids, texts = [item_ids[i] for i in order], [texts[i] for i in order]
    words = plain_words(pa.array(texts, pa.string()))
    hashes, counts = words.hashes(), np.diff(words.bounds)
    terms, term = np.unique(hashes, return_inverse=True)
    pieces = -(-counts // HALF)
    item, _ = run_lengths(pieces)  # entries
    own, place = run_lengths(counts)
    # Pieces of about equal length: a last one of few common words would match everywhere.
    entry = (np.cumsum(pieces) - pieces)[own] + place * pieces[own] // counts[own]
    entries = max(1, len(item))

    posting, times = np.unique(term * entries + entry, return_counts=True)
    term, entry = posting // entries, posting % entries
    length = np.bincount(entry, times, entries)
    known = np.bincount(term, minlength=len(terms))
    rarity = np.log(1 + (entries - known + 0.5) / (known + 0.5))
    weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[entry] / max(length.mean(), 1)))
    weight /= np.bincount(entry, weight, entries)[entry]

    table = np.zeros(1 << (16 * len(terms) + 1).bit_length(), np.int64)
    slot = (terms & np.uint64(len(table) - 1)).astype(np.int64)
    table[slot] = np.arange(len(terms))
    crowded = np.bincount(slot, minlength=len(table)) > 1

    keys, heads = np.unique(term * entries + entry // BLOCK, return_index=True)
    block_bound = np.maximum.reduceat(weight, heads) if len(heads) else weight
    block_from = np.searchsorted(keys, np.arange(len(terms) + 1) * entries)
    bound = np.maximum.reduceat(block_bound, block_from[:-1]) if len(terms) else block_bound
    runs = [list(side) for side in zip(*map(_item_runs, texts))] or [[], [], []]
    return Index(terms, table, crowded, bound, known > COMMON * entries, posting, weight, block_from[:-1], np.diff(block_from), keys % entries, block_bound, item, item_ids, *runs)


def _item_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the question, of the answer, and of the answer with the RUN - 1 words before it."""
    question, answer = (plain_words(pa.array([half])).hashes() for half in question_and_answer(text))
    ending = np.concatenate([question[1 - RUN :], answer]) if len(answer) else answer
    return _runs(question), _runs(answer), _runs(ending)


def _runs(hashes: np.ndarray) -> np.ndarray:
    none = np.zeros(0, np.int64)
    return np.unique(window_hashes(Words(none, none, none, np.array([0, len(hashes)])), hashes, RUN)[0])


def find_terms(index: Index, hashes: np.ndarray) -> np.ndarray:
    """The term of each word hash, or -1."""
    slot = (hashes & np.uint64(len(index.table) - 1)).astype(np.int64)
    term = index.table[slot]
    known = index.terms[term] == hashes
    crowded = np.flatnonzero(~known & index.crowded[slot])
    other = np.minimum(np.searchsorted(index.terms, hashes[crowded]), len(index.terms) - 1)
    found = index.terms[other] == hashes[crowded]
    term[crowded[found]], known[crowded[found]] = other[found], True
    return np.where(known, term, -1)


def search(index: Index, half: np.ndarray, term: np.ndarray, joined: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (passage, entry, score) that reach the threshold.

    half and term name the indexed words by half passage. Passage h is half h with half h + 1 if
    joined[h], else half h alone.
    """
    size, entries, halves = len(index.terms), len(index.item), len(joined)
    pair = np.sort(half * size + term)
    pair = pair[np.r_[True, pair[1:] != pair[:-1]]] if len(pair) else pair
    half, term = pair // size, pair % size
    common = index.common[term]
    closed = np.bincount(half[common], index.bound[term[common]], halves)
    half_open, term_open = half[~common], term[~common]

    places = np.searchsorted(half, np.arange(halves + 2))

    def scored(query: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of passages with all entries of a block each, where they reach the threshold."""
        entry = (block[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        query = np.repeat(query, BLOCK)[entry < entries]
        entry = entry[entry < entries]
        row, step = run_lengths(places[query + 1 + joined[query]] - places[query])
        wanted = np.sort((row * size + term[places[query][row] + step]))
        wanted = wanted[np.r_[True, wanted[1:] != wanted[:-1]]] if len(wanted) else wanted  # a word of both halves counts once
        row, posting = wanted // size, wanted % size * entries + entry[wanted // size]
        at = np.minimum(np.searchsorted(index.posting, posting), len(index.posting) - 1)
        score = np.bincount(row, np.where(index.posting[at] == posting, index.weight[at], 0), len(entry))
        good = score >= threshold
        return query[good], entry[good], score[good]

    results = [scored(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    blocks = -(-entries // BLOCK)
    step = max(1, CELLS // blocks)
    for low in range(0, halves, step):
        high = min(halves, low + step)
        part = slice(*np.searchsorted(half_open, [low, high + 1]))  # and the half after the last
        row, place = run_lengths(index.blocks[term_open[part]])
        place += index.block_from[term_open[part]][row]
        cell = (half_open[part][row] - low) * blocks + index.block[place]
        reach = np.bincount(cell, index.block_bound[place], (high + 1 - low) * blocks).astype(float).reshape(-1, blocks)
        reach[: min(halves, high + 1) - low] += closed[low : high + 1, None]
        reach = reach[:-1] + reach[1:] * joined[low:high, None]
        query, block = np.nonzero(reach >= threshold - 1e-9)
        results += [scored(query[at : at + PAIRS] + low, block[at : at + PAIRS]) for at in range(0, len(query), PAIRS)]
    return tuple(np.concatenate(side) for side in zip(*results))


def leaks(texts: pa.Array, index: Index, limits: tuple[float, float, float]) -> list[tuple]:
    """(text, item, score, question overlap, answer overlap) by position, for each verified match, in order."""
    threshold, question, answer = limits
    words = plain_words(texts)
    hashes, counts = words.hashes(), np.diff(words.bounds)
    if not len(index.terms) or not len(hashes):
        return []
    text, place = run_lengths(counts)
    halves = -(-counts // HALF)
    owner = np.repeat(np.arange(len(counts)), halves)
    joined = np.r_[owner[1:] == owner[:-1], False]
    term = find_terms(index, hashes)
    half = (np.cumsum(halves) - halves)[text] + place // HALF
    passage, entry, score = search(index, half[term >= 0], term[term >= 0], joined, threshold)

    best: dict[tuple[int, int], float] = {}
    for key, value in zip(zip(owner[passage].tolist(), index.item[entry].tolist()), score.tolist()):
        best[key] = max(value, best.get(key, 0))
    found, runs, last = [], np.zeros(0, np.uint64), None
    for (row, item), value in sorted(best.items()):
        if row != last:
            own = words.pick(np.arange(words.bounds[row], words.bounds[row + 1]))
            picked = hashes[words.bounds[row] : words.bounds[row + 1]]
            # Also shorter runs: a question or answer below RUN words is one run of all its words.
            runs, last = np.concatenate([window_hashes(own, picked, n)[0] for n in range(1, RUN + 1)]), row
        shares = [np.isin(part, runs).mean() if len(part) else 1.0 for part in (index.question[item], index.answer[item], index.ending[item])]
        shares = [shares[0], max(shares[1:])]
        if shares[0] >= question and shares[1] >= answer:
            found.append((row, item, value, *map(float, shares)))
    return found


def _leak_rows(batches: Iterator[pa.RecordBatch], index: Index, limits: tuple) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = leaks(batch.column("text"), index, limits)
        if found:
            rows, items, *values = zip(*found)
            ids = pa.array([index.item_ids[i] for i in items])
            columns = [batch.column("doc_id").take(pa.array(rows)), ids, *(pa.array(v, pa.float64()) for v in values)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])


def _clean_rows(batches: Iterator[pa.RecordBatch], index: Index, limits: tuple) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keep = np.ones(batch.num_rows, dtype=bool)
        keep[[row for row, *_ in leaks(batch.column("text"), index, limits)]] = False
        yield batch.filter(pa.array(keep))
