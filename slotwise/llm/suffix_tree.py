"""Language model scores by a probabilistic suffix tree over words.

The tree keeps a context, a run of words, if the words that follow it diverge from those that follow
its suffix, one word shorter, by more than chance allows. Each kept context has smoothed chances for the
next word, and at each place of a text the longest kept suffix of what came before predicts. The
root knows how often every word of the corpus occurs, and leaves the share of words that were seen once to
unseen words.

The tree is a Spark table that grows with the corpus. Texts are packed in groups, as numbers of their words.
The groups deal their runs into pieces by key. Each piece adds up the counts of its runs, and answers every
group in the order in which it sent them, so that no run is ever sent back. A run is counted only where
the runs in it, one word shorter, are frequent, as it is never more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.spelling import look_up
from slotwise.llm.toxicity import held_out
from slotwise.llm.words import mix, release, slices, split_words

DEPTH = 3
#: Runs of words that occur less often are left to shorter contexts.
LEAST = 5
#: A context stays if twice its count times the divergence from its suffix exceeds this much for each word that follows it.
DIVERGENCE = 10.0
#: Texts are packed in groups of about this many bytes.
GROUP_BYTES = 12_000_000
#: What a piece knows of runs of one length: for a group, of those that it sent; if part is null, of all frequent ones.
ANSWER = "piece long, part long, length int, runs binary"


def score_documents(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Every document's log10 probability, by a tree learned from the documents that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words drawn by their smoothed
    frequencies alone) and score (the tree's). The tokens of a text are its words in lower case and one end; a
    null text is empty. One in folds documents is held out by the checksum of its id; those without an id never are.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", held_out(F.col("doc_id"), folds).alias("held_out"))
    packed = rows.mapInArrow(_pack_texts, f"doc_id array<{kind}>, held_out array<boolean>, size long, texts long, tokens binary, words binary")
    groups = packed.withColumn("part", F.monotonically_increasing_id()).checkpoint()
    size, texts = groups.agg(F.sum("size"), F.sum("texts")).first()
    # The highest bits of a key are the number of its piece.
    shift = 64 - max(1, ((size or 0) // GROUP_BYTES).bit_length())
    texts_of = groups.select("part", "doc_id", "held_out", "tokens").groupBy("part")

    def total(sent: DataFrame, length: int) -> DataFrame:
        return sent.groupBy("piece").applyInArrow(lambda runs: _add_up(runs, length, shift), ANSWER).checkpoint()

    with _short_lived_shuffles(documents.sparkSession):
        sent = "piece long, part long, runs binary"
        counted = words = total(groups.select("part", "held_out", "tokens", "words").mapInArrow(partial(_count_words, shift=shift), sent), 1)
        for length in range(2, DEPTH + 2):
            answers = counted.filter("part is not null").groupBy("part")
            counted = counted.union(total(texts_of.cogroup(answers).applyInArrow(partial(_count_runs, length=length, shift=shift), sent), length))

        vocabulary = unpack(words.filter("part is null"))
        known, total_words, once, twice = vocabulary.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n"), *(F.count(F.when(F.col("n") == k, 1)) for k in (1, 2))).first()
        totals = {"texts": texts or 0, "words": total_words or 0, "known": known, "once": once, "twice": twice}
        tree = grow_tree(unpack(counted.filter("part is null")).filter(F.col("n") >= LEAST), totals)

    branches = tree.withColumn("piece", F.shiftrightunsigned("run", shift)).groupBy("piece")
    given = counted.groupBy("piece").cogroup(branches).applyInArrow(partial(_give_chances, shift=shift), f"{ANSWER}, chances binary")
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts_of.cogroup(given.groupBy("part")).applyInArrow(partial(_score_group, totals=totals, shift=shift), schema)


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each query's shuffle files go when it ends, as its result is in a checkpoint: every pass over the texts shuffles them."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def root_chances(count: np.ndarray, totals: dict[str, int]) -> np.ndarray:
    """Chances of words by their counts. Unseen words share what those seen once have.

    How many unseen words there are is estimated from how many were seen once and twice.
    """
    once = totals["once"] + 1
    unseen = once * once / (2 * (totals["twice"] + 1))
    return (1 - _stop(totals)) * np.where(count > 0, count, once / max(1.0, unseen)) / (totals["words"] + once)


def _stop(totals: dict[str, int]) -> float:
    return (totals["texts"] + 0.5) / (totals["texts"] + totals["words"] + 1)


def grow_tree(counted: DataFrame, totals: dict[str, int]) -> DataFrame:
    """The kept contexts (run, below, rest) of counted runs (length, run, context, suffix, n), whose parts are all counted too.

    After a kept context, a word's chance is the count of the run with it, over below. rest is the factor
    that the context puts on its suffix's chances of all words that it has no counted run for.
    """
    root = F.col("n") * float(root_chances(np.ones(1), totals)[0])
    level = counted.filter("length = 1").select("run", "n", root.alias("chance"))
    tree = []
    for length in range(2, DEPTH + 2):
        runs = counted.filter(F.col("length") == length).select("run", "context", "suffix", "n")
        runs = runs.join(level.select(F.col("run").alias("context"), F.col("n").alias("total")), "context")
        runs = runs.join(level.select(F.col("run").alias("suffix"), F.col("chance").alias("expected")), "suffix")
        gain = 2 * F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected")))
        tested = runs.groupBy("context").agg(gain.alias("gain"), F.count("*").alias("kinds"), F.first("total").alias("all"), F.sum("n").alias("seen"), F.sum("expected").alias("usual"))
        below = F.col("all") + F.col("kinds")
        left = (1 - F.col("seen") / below) / F.greatest(1 - F.col("usual"), F.lit(1e-3))
        kept = tested.filter(F.col("gain") > DIVERGENCE * F.col("kinds")).select("context", below.alias("below"), left.alias("rest")).checkpoint()
        tree.append(kept.withColumnRenamed("context", "run"))
        if length <= DEPTH:
            chance = F.coalesce(F.col("n") / F.col("below"), "expected")
            level = runs.join(kept.drop("rest"), "context", "left").select("run", "n", chance.alias("chance")).checkpoint()
    return reduce(DataFrame.union, tree)


def pack(fields: list[np.ndarray]) -> bytes:
    """Fields of equal type and length, compressed by the place of their bytes: the high ones are mostly alike."""
    values = np.stack(fields)
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return np.array(values.shape, np.int64).tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    """The fields as the rows of an array."""
    shape, width = np.frombuffer(packed, np.int64, 2), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[16:], int(shape.prod()) * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).reshape(shape)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each group of texts: its words' sorted hashes, and the place of each token among them, from 1; an end is 0."""
    held, size = [], 0
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        held.append((batch.column("doc_id"), batch.column("held_out"), np.insert(words.hashes(), words.bounds[1:], 0)))
        size += len(words.data)
        if size >= GROUP_BYTES:
            yield _pack_group(held, size)
            held, size = [], 0
    if held:
        yield _pack_group(held, size)


def _pack_group(held: list[tuple], size: int) -> pa.RecordBatch:
    ids, out, hashes = zip(*held)
    words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
    lists = [pa.ListArray.from_arrays(pa.array([0, sum(map(len, column))], pa.int32()), pa.concat_arrays(column)) for column in (ids, out)]
    learned = pc.sum(pc.invert(lists[1].values)).as_py()
    fields = [*lists, pa.array([size]), pa.array([learned]), pa.array([pack([tokens.astype(np.uint32)])], pa.binary()), pa.array([pack([words[1:]])], pa.binary())]
    return pa.RecordBatch.from_arrays(fields, ["doc_id", "held_out", "size", "texts", "tokens", "words"])


def _tokens(group: pa.Table | pa.RecordBatch, row: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A group's tokens, the text of each, and whether it is learned from."""
    tokens = unpacked(group.column("tokens")[row].as_py(), np.uint32)[0].astype(np.int64)
    text = np.cumsum(tokens == 0) - (tokens == 0)
    return tokens, text, ~group.column("held_out")[row].values.to_numpy(zero_copy_only=False)[text]


def _deal(part: int, keys: np.ndarray, fields: list[np.ndarray], shift: int) -> pa.RecordBatch:
    """Runs as one packed row for each piece; the first field, which mostly rises, is sent as its steps."""
    order = dealt_order(keys, shift)
    pieces, first = np.unique(keys[order] >> np.uint64(shift), return_index=True)
    fields = [field[order] for field in fields]
    packed = [pack([np.diff(fields[0][a:b], prepend=np.uint64(0)), *(field[a:b] for field in fields[1:])]) for a, b in zip(first, [*first[1:], len(order)])]
    return pa.RecordBatch.from_arrays([pa.array(pieces.astype(np.int64)), pa.array([part] * len(pieces), pa.int64()), pa.array(packed, pa.binary())], ["piece", "part", "runs"])


def dealt_order(keys: np.ndarray, shift: int) -> np.ndarray:
    """Piece by piece; small numbers are sorted much faster."""
    return np.argsort((keys >> np.uint64(shift)).astype(np.uint16 if shift >= 48 else np.uint64), kind="stable")


def run_key(numbers: list[np.ndarray]) -> np.ndarray:
    """Keys of runs by the numbers of their words; that of one word is its number."""
    key = numbers[0]
    for number in numbers[1:]:
        key = mix(mix(key) + number)
    return key


def _count_words(batches: Iterator[pa.RecordBatch], shift: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            words = unpacked(batch.column("words")[row].as_py())[0]
            tokens, _, learned = _tokens(batch, row)
            n = np.bincount(tokens, learned, len(words) + 1)[1:].astype(np.uint64)
            yield _deal(batch.column("part")[row].as_py(), words, [words, n], shift)


def _count_runs(group: pa.Table, answers: pa.Table, length: int, shift: int) -> pa.Table:
    """How often the runs of this length occur in a group's texts that are not held out."""
    tokens, _, learned = _tokens(group)
    answered = {k: _answers(answers, k, "runs") for k in range(1, length)}
    *_, (on, which, numbers, key) = islice(find_runs(tokens, answered[1][0], {k: found[0] > 0 for k, found in answered.items()}, shift), length - 1)
    n = np.bincount(which, learned[on], len(key)).astype(np.uint64)
    dealt = _deal(group.column("part")[0].as_py(), key, [*numbers, n], shift)
    del tokens, learned, answered, on, which, numbers, key
    release()
    return pa.Table.from_batches([dealt])


def _answers(answers: pa.Table, length: int, column: str, kind: type = np.uint64) -> np.ndarray:
    """The pieces' answers on a group's runs of this length, in the order in which it dealt them."""
    rows = answers.filter(pc.equal(answers.column("length"), length)).sort_by("piece").column(column).to_pylist()
    return np.concatenate([unpacked(row, kind) for row in rows], axis=1) if rows else np.zeros((3, 0), kind)


def find_runs(tokens: np.ndarray, words: np.ndarray, frequent: dict[int, np.ndarray], shift: int) -> Iterator[tuple]:
    """For each length from 2: the tokens at which runs end, which run each is, and the runs' words and keys.

    words has the numbers of the group's words, 0 for rare ones. frequent tells which of the shorter runs are, as dealt.
    """
    word = np.where(np.r_[np.uint64(0), words][tokens] > 0, tokens - 1, -1)
    at, numbers = word, [words]
    for length in count(2):
        on = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0)) + 1
        kinds, which = np.unique(at[on - 1] << 32 | word[on], return_inverse=True)
        numbers = [*(number[kinds >> 32] for number in numbers), words[kinds & 0xFFFFFFFF]]
        key = run_key(numbers)
        yield on, which, numbers, key
        known = np.zeros(len(kinds), bool)
        known[dealt_order(key, shift)] = frequent[length]
        at = np.full(len(tokens), -1)
        at[on] = np.where(known[which], which, -1)


def _add_up(sent: pa.Table, length: int, shift: int) -> pa.Table:
    """The counts of one piece's runs over all groups.

    Each group learns its runs' places among the frequent ones, from 1, or 0; for words, their numbers and counts.
    """
    piece, parts = sent.column("piece")[0].as_py(), sent.column("part").to_pylist()
    blocks = [unpacked(row) for row in sent.column("runs").to_pylist()]
    ends = np.cumsum([block.shape[1] for block in blocks])
    for block in blocks:
        np.cumsum(block[0], out=block[0])
    *numbers, n = np.concatenate(blocks, axis=1)
    del blocks
    kinds, first, which = np.unique(run_key(numbers), return_index=True, return_inverse=True)
    n = np.bincount(which, n, len(kinds)).astype(np.uint64)
    good = n >= LEAST
    place = np.where(good, np.cumsum(good), 0).astype(np.uint64)
    if length == 1:
        place[good] += np.uint64(piece << shift)
        answers, own = [place[which], n[which]], [place, place, place, n]
    else:
        numbers = [number[first[good]] for number in numbers]
        answers, own = [place[which]], [kinds[good], run_key(numbers[:-1]), run_key(numbers[1:]), n[good]]
    packed = [pack([answer[a:b] for answer in answers]) for a, b in zip([0, *ends], ends)]
    del numbers, first, which, answers
    release()
    size = len(parts) + 1
    return pa.table({"piece": pa.array([piece] * size, pa.int64()), "part": pa.array([*parts, None], pa.int64()), "length": pa.array([length] * size, pa.int32()), "runs": pa.array([*packed, pack(own)], pa.binary())})


def unpack(packed: DataFrame) -> DataFrame:
    """A row for each of the pieces' own runs: key, that without its last word, that without its first word, count."""
    return packed.select("length", "runs").mapInArrow(_unpack, "length int, run long, context long, suffix long, n long")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length, runs in zip(batch.column("length").to_pylist(), batch.column("runs").to_pylist()):
            fields = unpacked(runs).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(fields.shape[1], length, np.int32)), *map(pa.array, fields)], ["length", "run", "context", "suffix", "n"])


def _give_chances(counted: pa.Table, tree: pa.Table, shift: int) -> pa.Table:
    """For each group's runs in one piece: their counts, and below and rest if they are kept contexts; 0 for all else."""
    run = tree.column("run").to_numpy().view(np.uint64)
    order = np.argsort(run)
    given = []
    for length in pc.unique(counted.column("length")).to_pylist():
        rows = counted.filter(pc.equal(counted.column("length"), length))
        own = unpacked(rows.filter(pc.is_null(rows.column("part"))).column("runs")[0].as_py())
        keys, _, _, n = own[:, own[3] >= LEAST]
        kept = [look_up(run[order], tree.column(name).to_numpy()[order], keys, 0) for name in ("below", "rest")]
        values = [np.r_[0, value].astype(np.float32) for value in (n, *kept)]
        rows = rows.filter(pc.is_valid(rows.column("part")))
        places = [(unpacked(runs)[0] & np.uint64((1 << shift) - 1)).astype(np.int64) for runs in rows.column("runs").to_pylist()]
        chances = pa.array([pack([value[place] for value in values]) for place in places], pa.binary())
        # Only of words are the counts needed again.
        runs = rows.column("runs") if length == 1 else pa.nulls(len(rows), pa.binary())
        given.append(rows.set_column(3, "runs", runs).append_column("chances", chances))
    return pa.concat_tables(given)


def _score_group(group: pa.Table, given: pa.Table, totals: dict[str, int], shift: int) -> pa.Table:
    tokens, text, _ = _tokens(group)
    numbers, counts = _answers(given, 1, "runs")[:2]
    branches = {length: _answers(given, length, "chances", np.float32) for length in range(1, DEPTH + 2)}
    ends, all_tokens, kinds = totals["texts"], totals["words"] + totals["texts"], totals["known"] + (totals["texts"] > 0)
    known = np.r_[ends, counts.astype(np.int64)][tokens]
    chance = np.r_[_stop(totals), root_chances(counts.astype(np.int64), totals)][tokens]
    n = np.bincount(text)
    base = np.bincount(text, np.log10(known + 0.1)) - n * np.log10(all_tokens + 0.1 * (kinds + 1))

    frequent = {length: found[0] > 0 for length, found in branches.items()}
    # For the run that ends at each token, as a context of the next one.
    _, below, rest = np.insert(branches[1], 0, 0, axis=1)[:, tokens]
    runs = find_runs(tokens, numbers, frequent, shift)
    for length, (on, which, _, key) in zip(range(2, DEPTH + 2), runs):
        found = np.empty((3, len(key)), np.float32)
        found[:, dealt_order(key, shift)] = branches.pop(length)
        at = np.zeros((3, len(tokens)), np.float32)
        at[:, on] = found[:, which]
        after = np.flatnonzero(below[:-1]) + 1
        n_after = at[0][after].astype(np.float64)
        chance[after] = np.where(n_after > 0, n_after / below[after - 1], rest[after - 1] * chance[after])
        _, below, rest = at
    score = np.bincount(text, np.log10(chance))
    fields = [n, np.bincount(text, known > 0).astype(np.int64), np.full(len(n), all_tokens), base, score]
    return pa.table([group.column("doc_id")[0].values, group.column("held_out")[0].values, *map(pa.array, fields)], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
