"""Near-duplicate classes of documents by weighted minhash with darts.

Every run of five words is an element whose weight is the number of times that it occurs. Each
unit of weight is a region at which hashed darts are thrown one after the other, at
exponentially distributed moments; each dart also names one coordinate of the signature. The
earliest dart of a coordinate is its value. Two texts agree in a coordinate with a probability
equal to their weighted Jaccard similarity, and a text needs only about as many darts as it has
elements and coordinates, not one hash for each pair of them.

Coordinates are joined in bands. Texts that share a band are compared by their true similarity,
and the links that pass form the classes. Where many texts share a band, all that are not yet in one class are
compared with all others at once, as products of matrices that tell which text has which run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.graph import components
from slotwise.llm.words import mix, run_lengths, slices, split_words, text_bytes, window_hashes
from slotwise.sources.sinks import work_path

#: A pair of similarity 0.8 shares no band in 1 of 20,000 cases, one of 0.9 in 1 of 10^9.
BANDS, ROWS = 25, 5
#: Buckets of at most so many texts are compared pair by pair; those of larger ones by matrices.
SMALL_BUCKET = 32
#: A matrix has texts with about so many runs of words on each side, and each text counts as TEXT_RUNS more.
SIDE_RUNS, TEXT_RUNS = 500_000, 500
#: So many runs of words are columns at once; runs with at most RARE_PAIRS pairs of texts are counted pair by pair.
COLUMNS, RARE_PAIRS = 4096, 64
#: Pairs that agree in less than this share of all coordinates are not compared; 1 pair of 70,000 with similarity 0.8 does.
LEAST_AGREEMENT = 0.65


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """(doc_id, class_id, class_texts), a row for each document; class_id is the smallest doc_id of the class.

    Documents belong to one class if their texts are equal or if a chain of links joins them,
    each between texts whose runs of words have at least the given weighted Jaccard similarity. A text with fewer
    words than a run is one run. class_texts counts the different texts of the class. Texts
    without words only equal the same text; a null text forms a class of its own, as does a
    missing doc_id's text when nothing else equals it (then class_id is null).
    """
    rows = documents.select("doc_id", copy_key(F.col("text")).alias("copy"))
    classes = text_classes(documents, similarity, words)
    return rows.filter("copy is not null").join(classes, "copy").select("doc_id", "class_id", "class_texts").union(
        rows.filter("copy is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long"))
    )


def drop_near_duplicates(documents: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """The documents without all but one of each class: the one with the smallest doc_id, nulls last.

    Columns stay as they are. Documents with a null text all stay.
    """
    columns = documents.columns
    classes = text_classes(documents, similarity, words)
    kept = classes.filter("copy = class_copy").select(F.col("copy").alias("__copy"), F.col("class_id").alias("__id"))
    rows = documents.withColumn("__key", copy_key(F.col("text")))
    # Equal texts differ in doc_id, so both together spread even a very large group of copies.
    one = rows.join(kept, (F.col("__key") == F.col("__copy")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    return one.dropDuplicates(["__copy", "__id"]).select(columns).union(documents.filter("text is null"))


def copy_key(text: Column) -> Column:
    """16 bytes that are equal for equal texts; null for null."""
    return F.unhex(F.md5(text))


def text_classes(documents: DataFrame, similarity: float, words: int) -> DataFrame:
    """(copy, class_id, class_copy, class_texts) for each different text; class_copy is the text that has class_id."""
    spark = documents.sparkSession
    source = documents.select("doc_id", "text", copy_key(F.col("text")).alias("copy")).filter("text is not null")
    path = work_path(spark, "signatures")
    sketched = source.mapInArrow(partial(_band_keys, words=words), "doc_id long, copy binary, runs long, bands array<long>, print binary")
    sketched.groupBy("copy").agg(F.min("doc_id").alias("doc_id"), F.first("runs").alias("runs"), F.first("bands").alias("bands"), F.first("print").alias("print")).write.parquet(path)
    texts = spark.read.parquet(path)

    # Every text is a class of its own at first.
    buckets = _mixed(texts.select("copy", "runs", F.explode("bands").alias("bucket"), F.col("copy").alias("label")))
    wanted = source.join(buckets.select("copy").distinct(), "copy", "left_semi")
    path = work_path(spark, "candidates")
    wanted.groupBy("copy").agg(F.first("text").alias("text")).write.parquet(path)
    candidates = spark.read.parquet(path)

    def similar(pairs: DataFrame) -> DataFrame:
        return _similar_pairs(_agreeing_pairs(pairs, texts), candidates, similarity, words)

    # Comparing with one text of each bucket joins most of a large class; the rest need only look at other classes.
    links = similar(_pairs_with_hub(buckets, similarity)).checkpoint()
    own = components(links).select(F.col("node").alias("copy"), F.col("label").alias("now"))
    buckets = buckets.select("copy", "runs", "bucket", "label").join(own, "copy", "left")
    buckets = _mixed(buckets.select("copy", "runs", "bucket", F.coalesce("now", "copy").alias("label")))
    small, large = buckets.filter(F.col("members") <= SMALL_BUCKET), buckets.filter(F.col("members") > SMALL_BUCKET)
    small = small.select("copy", "runs", "bucket", "label")
    pairs = small.alias("x").join(small.alias("y"), "bucket").filter("x.copy < y.copy and x.label != y.label").filter(_close("x.runs", "y.runs", similarity))
    links = links.union(similar(pairs.select(F.col("x.copy").alias("a"), F.col("y.copy").alias("b"))))
    if not large.isEmpty():
        links = links.union(_family_links(large, candidates, similarity, words))
    labels = components(links)

    joined = texts.select("copy", "doc_id").join(labels.withColumnRenamed("node", "copy"), "copy", "left")
    joined = joined.select("copy", "doc_id", F.coalesce("label", "copy").alias("label"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy"))
    classes = joined.groupBy("label").agg(first.alias("first"), F.count("*").alias("class_texts"))
    return joined.join(classes, "label").select("copy", F.col("first.doc_id").alias("class_id"), F.col("first.copy").alias("class_copy"), "class_texts")


def _mixed(buckets: DataFrame) -> DataFrame:
    """The buckets (copy, runs, bucket, label) with texts of more than one class, with their size as members and one text as hub.

    The hub is the bucket's text that meets the most other texts in all its buckets. In a large group of
    copies of one text, each changed elsewhere, that is the original, to which all others are closest.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.min("label").alias("low"), F.max("label").alias("high"))
    buckets = buckets.join(sizes.filter("low != high").drop("low", "high"), "bucket").checkpoint()
    met = buckets.groupBy("copy").agg(F.sum("members").alias("met"))
    text = F.struct("copy", "label", "runs")
    chosen = buckets.join(met, "copy").groupBy("bucket").agg(F.max_by(text, F.struct("met", "copy")).alias("hub"))
    return buckets.join(chosen, "bucket").checkpoint()


def _pairs_with_hub(buckets: DataFrame, similarity: float) -> DataFrame:
    """(a, b): each bucket's hub with every text of another class that is about as long."""
    pairs = buckets.filter("label != hub.label").filter(_close("runs", "hub.runs", similarity))
    return pairs.select(F.least("hub.copy", "copy").alias("a"), F.greatest("hub.copy", "copy").alias("b"))


def _family_links(buckets: DataFrame, texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """Links (a, b) that join all classes with similar texts, among texts that buckets connect to a family.

    Texts outside a family's largest class, the open ones, are compared with all of the family. Lengths fall in
    levels so wide that similar texts are at most one level apart.
    """
    family = components(buckets.select(F.col("hub.copy").alias("a"), F.col("copy").alias("b"))).select(F.col("node").alias("copy"), F.col("label").alias("family"))
    level = F.floor(F.log("runs") / (0.001 - math.log(similarity)))
    members = buckets.select("copy", "label", "runs", level.alias("level")).distinct().join(family, "copy")
    largest = members.groupBy("family", "label").agg(F.count("*").alias("n")).groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    members = members.join(largest, "family").checkpoint()
    sides = {
        "open": members.filter("label != largest"),
        "all": members.withColumn("level", F.explode(F.array(*(F.col("level") + k for k in (-1, 0, 1))))),
    }
    parts = None
    for name, side in sides.items():
        size = side.groupBy("family", "level").agg(F.ceil(F.sum(F.col("runs") + TEXT_RUNS) / SIDE_RUNS).alias(f"{name}_parts"))
        parts = parts.join(size, ["family", "level"]) if parts else size
    tiles = None
    for name, other in (("open", "all"), ("all", "open")):
        own = F.pmod(F.xxhash64("copy"), F.col(f"{name}_parts")).alias(f"{name}_part")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(f"{other}_part")
        side = sides[name].join(parts, ["family", "level"]).select("copy", "label", "family", "level", F.lit(name == "open").alias("open"), own, every)
        tiles = tiles.unionByName(side) if tiles else side
    groups = tiles.join(texts, "copy").groupBy("family", "level", "open_part", "all_part")
    return groups.applyInArrow(lambda tile: _similar_in_tile(tile, similarity, words), "a binary, b binary")


def _similar_in_tile(tile: pa.Table, similarity: float, words: int) -> pa.Table:
    """Enough links between open and other texts to join all classes that have similar ones."""
    is_open = tile.column("open").to_numpy()
    rows, columns = np.flatnonzero(is_open), np.flatnonzero(~is_open)
    texts, copies = tile.column("text"), tile.column("copy")
    label = np.unique(np.array(tile.column("label").to_pylist(), object), return_inverse=True)[1]
    similar = all_similarities(texts.take(pa.array(rows)), texts.take(pa.array(columns)), words) >= similarity
    left, right = [], []
    for row, found in zip(rows, similar):
        found = columns[found]
        found = found[label[found] != label[row]]
        joined, first = np.unique(label[found], return_index=True)
        left += [row] * len(first)
        right += found[first].tolist()
        if len(joined):
            label[np.isin(label, joined)] = label[row]
    ends = (pa.array(side, pa.int64()) for side in (left, right))
    return pa.table([copies.take(end).cast(pa.binary()) for end in ends], ["a", "b"])


def all_similarities(left: pa.ChunkedArray, right: pa.ChunkedArray, words: int) -> np.ndarray:
    """The weighted Jaccard similarity of every left text (row) with every right one (column)."""
    keys, owners = zip(*(_regions(texts, words) for texts in (left, right)))
    sizes = [np.bincount(owner, minlength=len(texts)) for owner, texts in zip(owners, (left, right))]
    shared = np.intersect1d(*keys)
    entries, times = [], []
    for key, owner in zip(keys, owners):
        known = np.isin(key, shared)
        run, owner = np.searchsorted(shared, key[known]), owner[known]
        order = np.argsort(run, kind="stable")
        entries.append((run[order], owner[order]))
        times.append(np.bincount(run, minlength=len(shared)))
    rare = times[0] * times[1] <= RARE_PAIRS

    (run, row), (other, column) = entries
    own = rare[other]
    place, step = run_lengths(times[0][other[own]])
    first = np.cumsum(times[0]) - times[0]
    cell = row[first[other[own]][place] + step] * len(right) + column[own][place]
    both = np.bincount(cell, minlength=len(left) * len(right)).reshape(len(left), len(right)).astype(np.float64)

    number = np.where(rare, -1, np.cumsum(~rare) - 1)
    for low in range(0, int((~rare).sum()), COLUMNS):
        has = []
        for (run, owner), texts in zip(entries, (left, right)):
            at = number[run] - low
            inside = (number[run] >= 0) & (at >= 0) & (at < COLUMNS)
            has.append(np.zeros((len(texts), COLUMNS), np.float32))
            has[-1][owner[inside], at[inside]] = 1
        both += has[0] @ has[1].T
    return both / np.maximum(sizes[0][:, None] + sizes[1] - both, 1)


def _regions(texts: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each unit of weight of each text's runs of words, and the text; the n-th unit of a run has the same hash in every text."""
    split = split_words(texts)
    run, text = window_hashes(split, split.hashes(), words)
    order = np.lexsort((run, text))
    run, text = run[order], text[order]
    heads = np.r_[True, (run[1:] != run[:-1]) | (text[1:] != text[:-1])][: len(run)]
    places = np.arange(len(run))
    return mix(run + mix(places - np.maximum.accumulate(np.where(heads, places, 0)) + 1)), text


def _prints(column: pa.Array) -> np.ndarray:
    """Two bytes of each coordinate, a row for each text."""
    return text_bytes(column)[1].view(np.uint16).reshape(-1, BANDS * ROWS)


def _close(left: str, right: str, similarity: float) -> Column:
    """Whether two numbers of runs of words leave room for the similarity."""
    return F.least(left, right) >= similarity * F.greatest(left, right)


def _agreeing_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b), each once, whose signatures leave room for the similarity, by two bytes of each coordinate."""
    first, second = (texts.select(F.col("copy").alias(side), F.col("print").alias(f"print_{side}")) for side in "ab")
    return pairs.distinct().join(first, "a").join(second, "b").mapInArrow(_keep_agreeing, "a binary, b binary")


def _keep_agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (_prints(batch.column(f"print_{side}")) for side in "ab")
        yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= LEAST_AGREEMENT))


def _similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity."""
    first = texts.select(F.col("copy").alias("a"), F.col("text").alias("text"))
    second = texts.select(F.col("copy").alias("b"), F.col("text").alias("other"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text", "other")
    return both.mapInArrow(partial(_keep_similar, similarity=similarity, words=words), "a binary, b binary")


def _keep_similar(batches: Iterator[pa.RecordBatch], similarity: float, words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = weighted_jaccard(batch.column("text"), batch.column("other"), words)
        yield batch.select(["a", "b"]).filter(pa.array(found >= similarity))


def weighted_jaccard(left: pa.Array, right: pa.Array, words: int) -> np.ndarray:
    """For each row, the sum of the smaller counts of all runs of words over the sum of the larger ones."""
    runs, rows, counts = [], [], []
    for side, texts in enumerate((left, right)):
        split = split_words(texts)
        run, row = window_hashes(split, split.hashes(), words)
        runs.append(run)
        rows.append(row)
        counts.append(np.full(len(run), side, np.int64))
    run, row, side = np.concatenate(runs), np.concatenate(rows), np.concatenate(counts)
    order = np.lexsort((run, row))
    run, row, side = run[order], row[order], side[order]
    if not len(run):
        return np.zeros(len(left))
    heads = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (row[1:] != row[:-1])])
    in_right = np.add.reduceat(side, heads)
    in_left = np.diff(np.r_[heads, len(run)]) - in_right
    smaller = np.bincount(row[heads], np.minimum(in_left, in_right), len(left))
    larger = np.bincount(row[heads], np.maximum(in_left, in_right), len(left))
    return smaller / np.maximum(larger, 1)


def _band_keys(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        split = split_words(batch.column("text"))
        run, text = window_hashes(split, split.hashes(), words)
        darts, filled = dart_signatures(run, text, batch.num_rows, BANDS * ROWS)
        keys = np.zeros((batch.num_rows, BANDS), np.uint64)
        for row in range(ROWS):
            keys = mix(keys + darts[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
        ends = np.r_[0, np.cumsum(np.where(filled, BANDS, 0))].astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].reshape(-1).view(np.int64)))
        runs = pa.array(np.bincount(text, minlength=batch.num_rows))
        prints = pa.array([row.tobytes() for row in darts.astype(np.uint16)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), runs, bands, prints], ["doc_id", "copy", "runs", "bands", "print"])


def dart_signatures(elements: np.ndarray, owner: np.ndarray, owners: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Weighted minhash signatures (owners x coordinates) and which owners have any elements.

    elements: hashes, one for each unit of weight, so an element of weight 3 occurs three times;
    owner: the text of each.
    """
    order = np.argsort(mix(elements + mix(owner)))  # brings the units of an element of a text together
    elements, owner = elements[order], owner[order]
    signatures = np.zeros((owners, coordinates), np.uint64)
    if not len(elements):
        return signatures, np.zeros(owners, bool)
    # The n-th unit of an element is the same region in every text.
    heads = np.r_[True, (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])]
    places = np.arange(len(elements))
    unit = places - np.maximum.accumulate(np.where(heads, places, 0))
    regions = mix(elements + mix(unit + 1))

    weights = np.bincount(owner, minlength=owners)
    darts = coordinates * (np.log(coordinates) + 3)
    until = darts / np.maximum(weights, 1)
    todo = weights > 0
    while todo.any():
        chosen = todo[owner]
        best, values = _earliest(regions[chosen], owner[chosen], until, owners, coordinates)
        full = todo & (best < np.inf).all(axis=1)
        signatures[full] = values[full]
        todo &= ~full
        until = until * 2
    return signatures, weights > 0


def _earliest(regions: np.ndarray, owner: np.ndarray, until: np.ndarray, owners: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Throw each region's darts up to its owner's moment: the earliest moment and that dart's hash by coordinate."""
    best = np.full(owners * coordinates, np.inf)
    values = np.zeros(owners * coordinates, np.uint64)
    moment, throw = np.zeros(len(regions)), 0
    while len(regions):
        throw += 1
        dart = mix(regions + np.uint64(throw))
        moment = moment - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
        on = moment < until[owner]
        regions, owner, moment, dart = regions[on], owner[on], moment[on], mix(dart[on])
        cell = owner * coordinates + (dart % np.uint64(coordinates)).astype(np.int64)
        np.minimum.at(best, cell, moment)
        first = moment == best[cell]
        values[cell[first]] = dart[first]
    return best.reshape(owners, coordinates), values.reshape(owners, coordinates)
