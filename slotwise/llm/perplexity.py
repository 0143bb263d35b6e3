"""Quality rules by the perplexity of a modified Kneser-Ney model of each language.

Spark counts the runs of bytes in the words of each language, discounts them and hands what is left to
shorter runs. The common runs go to the tasks as sorted arrays of keys; the scores of rare ones are joined to
the texts that have them. One more model is counted over
all languages, so a document that names the wrong language isn't taken for noise. Documents
outside the band of perplexities that is usual for their language are rejected: above it lies noise,
below it text that repeats the same few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.spelling import Spelling, common_runs, count_runs
from slotwise.llm.toxicity import distinct_words
from slotwise.llm.words import Words, slices, split_words, text_bytes, window_hashes
from slotwise.sources.sinks import work_path

SIZE = 5
#: Half the width of the band, in robust standard deviations of the log perplexity.
WIDTH = 5.0
#: The band of a text of so many words is the square root of 2 times as wide as that of a very long one.
USUAL_WORDS = 100
#: Prose needs fewer digits (of log10) a byte in its own language; beyond that the model of all languages is asked too.
DOUBTFUL = 0.6
#: The score of runs that no model counted: Spark counts the words of a text that isn't valid UTF-8 by other bytes than it has.
UNSEEN = np.log10(1 / 256)
#: Names, which no language has, for the models of all languages and of texts without one.
ALL, NONE = "\1", "\0"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_documents(documents: DataFrame, width: float = WIDTH) -> DataFrame:
    """doc_id, lang, the counts of the base rules, base_failed, perplexity, lowest, highest and kept for every document.

    perplexity is that of a word under the model of the document's language (null is a language too), or of all
    languages where its own one doesn't know such text; it is null for texts without words.
    Its band is the language's median, times or by the factor that width robust standard
    deviations make, and wider for texts with few words, whose averages vary more. base_failed: fewer than 10 words, or over a fifth of the words in runs of five that
    occur twice. kept: neither failed nor outside the band.
    """
    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "text")
    fields = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang string, {fields}, bytes long, own double, general double, own_rare array<long>, general_rare array<long>"
    path = work_path(spark, "perplexity")
    models, scored = train(rows)
    rows.mapInArrow(partial(_measured, trained=models), schema).write.parquet(path)
    measured = add_rare_runs(spark.read.parquet(path), scored.filter("not held").select("lang", "run", "score")).withColumn("log", F.log("perplexity")).checkpoint()
    scored.unpersist()

    middle = measured.groupBy("lang").agg(F.percentile_approx("log", F.lit(0.5), F.lit(1000)).alias("middle"))
    centred = measured.join(middle.withColumnRenamed("lang", "own"), F.col("lang").eqNullSafe(F.col("own"))).drop("own")
    spread = centred.groupBy("lang").agg(F.first("middle").alias("middle"), (F.percentile_approx(F.abs(F.col("log") - F.col("middle")), F.lit(0.5), F.lit(1000)) * 1.4826).alias("spread"))
    bands = spread.select(F.col("lang").alias("own"), "middle", "spread")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    usual = F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False))
    half = width * F.col("spread") * F.sqrt(1 + F.lit(USUAL_WORDS) / F.greatest("n_words", F.lit(1)))
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("own"))).withColumn("base_failed", failed)
    judged = judged.withColumns({"lowest": F.exp(F.col("middle") - half), "highest": F.exp(F.col("middle") + half)})
    return judged.select("doc_id", "lang", *COUNTS, "base_failed", "perplexity", "lowest", "highest", (~F.col("base_failed") & usual).alias("kept"))


def train(documents: DataFrame) -> tuple[dict[str | None, Spelling], DataFrame]:
    """A modified Kneser-Ney model for each language of documents (lang, text): its common runs, and the persisted table (lang, run, score, held) of all."""
    words = documents.select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).filter("word != ''")
    runs = count_runs(words.groupBy("lang", "word").agg(F.count("*").alias("n")), SIZE).checkpoint()
    everything = runs.groupBy(F.lit(ALL).alias("lang"), "size", "run").agg(F.sum("n").alias("n"))
    runs = runs.withColumn("lang", F.coalesce("lang", F.lit(NONE))).union(everything)

    # Shorter runs count by how many bytes precede them, unless they begin a word.
    size = F.col("size") - 1
    unit = F.expr("shiftleft(1L, 8 * (size - 1))")
    preceded = runs.filter("size > 1").groupBy("lang", size.alias("size"), (F.pmod("run", unit) + size * unit).alias("run")).agg(F.count("*").alias("before"))
    # The bytes of a run without the last one.
    context = F.shiftright(F.col("run") - F.col("size") * unit * 256, 8) + size * unit
    counted = runs.join(preceded, ["lang", "size", "run"], "left").select("lang", "size", "run", "n", F.coalesce("before", "n").alias("c"), context.alias("context")).persist()

    of = counted.groupBy("lang", "size").agg(*(F.count(F.when(F.col("c") == k, 1)).alias(f"n{k}") for k in (1, 2, 3, 4)))
    y = F.expr("n1 / (n1 + 2 * n2)")
    discounts = of.select("lang", "size", *(F.coalesce(F.least(F.greatest(F.lit(k) - (k + 1) * y * F.try_divide(f"n{k + 1}", f"n{k}"), F.lit(0.1)), F.lit(float(k))), F.lit(0.5 * k)).alias(f"d{k}") for k in (1, 2, 3)))
    discount = F.when(F.col("c") == 1, F.col("d1")).when(F.col("c") == 2, F.col("d2")).otherwise(F.col("d3"))
    discounted = counted.join(F.broadcast(discounts), ["lang", "size"]).withColumn("discount", discount)
    totals = discounted.groupBy("lang", "size", "context").agg(F.sum("c").alias("total"), F.greatest(F.sum("discount") / F.sum("c"), F.lit(1e-6)).alias("rest"))
    shares = discounted.join(totals, ["lang", "size", "context"]).select("lang", "size", "run", "n", ((F.col("c") - F.col("discount")) / F.col("total")).alias("share"), "rest").persist()

    scored = common_runs(score_runs(shares)).persist()
    lowest = {r.lang: r.lowest for r in scored.filter("not held").groupBy("lang").agg(F.min("score").alias("lowest")).collect()}
    table = scored.filter("held").select("lang", "run", "score").toArrow()
    models = {}
    for name in {*pc.unique(table.column("lang")).to_pylist(), *lowest}:
        own = table.filter(pc.equal(table.column("lang"), name)).sort_by("run")
        models[None if name == NONE else name] = Spelling(SIZE, own.column("run").to_numpy().astype(np.uint64), own.column("score").to_numpy(), min(UNSEEN, lowest.get(name, 0.0)))
    shares.unpersist()
    counted.unpersist()
    return models, scored


def score_runs(shares: DataFrame) -> DataFrame:
    """(lang, run, n, score) for full runs: the log10 chance of the last byte after those before it.

    shares has for each run its last byte's share after the others, and the rest that these leave to the run without its first byte.
    """
    full = shares.filter(f"size = {SIZE} or size > 1 and shiftright(run, 8 * (size - 1)) % 256 = 32").withColumn("shorter", F.lit(1 / 256))
    for size in range(1, SIZE):
        unit = F.lit(1 << 8 * size)
        part = shares.filter(F.col("size") == size).select("lang", F.col("run").alias("end"), F.col("share").alias("end_share"), F.col("rest").alias("end_rest"))
        end = F.when(F.col("size") > size, F.pmod("run", unit) + size * unit)
        # A language has 65,536 runs of two bytes at most.
        full = full.withColumn("end", end).join(F.broadcast(part) if size < 3 else part, ["lang", "end"], "left")
        full = full.withColumn("shorter", F.coalesce(F.expr("end_share + end_rest * shorter"), "shorter")).drop("end", "end_share", "end_rest")
    return full.select("lang", "run", "n", F.log10(F.expr("share + rest * shorter")).alias("score"))


def add_rare_runs(measured: DataFrame, rare: DataFrame) -> DataFrame:
    """The perplexity of measured texts, whose rare runs get their scores from the table (lang, run, score)."""
    asked = [measured.select("row", name.alias("lang"), F.explode(runs).alias("run")) for name, runs in ((F.coalesce("lang", F.lit(NONE)), "own_rare"), (F.lit(ALL), "general_rare"))]
    general = F.col("lang") == ALL
    score = F.coalesce("score", F.lit(float(UNSEEN)))
    added = asked[0].union(asked[1]).join(rare, ["lang", "run"], "left").groupBy("row").agg(F.sum(F.when(~general, score)).alias("more_own"), F.sum(F.when(general, score)).alias("more_general"))
    own, general = (F.col(name) + F.coalesce(f"more_{name}", F.lit(0.0)) for name in ("own", "general"))
    total = F.when(own < -DOUBTFUL * F.col("bytes"), F.greatest(own, general)).otherwise(own)
    perplexity = F.when(F.col("n_words") > 0, F.pow(F.lit(10.0), -total / F.col("n_words")))
    return measured.join(added, "row", "left").select("doc_id", "lang", *COUNTS, perplexity.alias("perplexity"))


def _measured(batches: Iterator[pa.RecordBatch], trained: dict[str | None, Spelling]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for lang in pc.unique(batch.column("lang")):
            same = pc.is_null(batch.column("lang")) if not lang.is_valid else pc.fill_null(pc.equal(batch.column("lang"), lang), False)
            part = batch.filter(same)
            words = split_words(part.column("text"), lower=False)
            size = part.num_rows
            length, own, general = np.zeros(size, np.int64), np.zeros(size), np.full(size, np.nan)
            rare = [pa.array([[]] * size, pa.list_(pa.int64()))] * 2
            if len(words.start):
                distinct, _, ids = distinct_words(words)
                text = words.text_index()
                length = np.bincount(text, words.end - words.start + 1, size).astype(np.int64)
                model = trained[lang.as_py()]
                own, count, runs = model.log10(distinct, ids, text, size)
                rare[0] = _lists(count, runs)
                # Also where only the rare runs may make it so.
                doubtful = own + model.lowest * count < -DOUBTFUL * length
                asked, again = np.unique(ids[doubtful[text]], return_inverse=True)
                if len(asked):
                    total, count, runs = trained[ALL].log10(distinct.pick(asked), again, text[doubtful[text]], size)
                    general, rare[1] = np.where(doubtful, total, np.nan), _lists(count, runs)
            values = [pa.array(x) for x in text_counts(part.column("text"), words).values()]
            scores = [pa.array(length), pa.array(own), pa.array(general, from_pandas=True), *rare]
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), part.column("lang"), *values, *scores], ["row", "doc_id", "lang", *COUNTS, "bytes", "own", "general", "own_rare", "general_rare"])


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values.astype(np.int64)))


def text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """The counts of the base rules for each text, whose words must keep their case."""
    size, text, counts = len(words.bounds) - 1, words.text_index(), np.diff(words.bounds)
    offsets, data = text_bytes(texts)

    def until(marked: np.ndarray) -> np.ndarray:
        return np.r_[0, np.cumsum(marked)]

    tails = until((data & 0xC0) == 0x80)  # bytes that do not begin a character
    chars = (words.end - words.start) - (tails[words.end] - tails[words.start])
    signs = until(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)))

    # Lines, from each text's start or newline to the next newline or text's end.
    breaks = np.flatnonzero(data == 0x0A)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    begin = np.concatenate([offsets[:-1], breaks + 1])
    line_text = np.concatenate([np.arange(size), owner])
    order = np.lexsort((begin, line_text))
    begin, line_text = begin[order], line_text[order]
    end = np.where(np.r_[line_text[1:] == line_text[:-1], False], np.r_[begin[1:] - 1, 0], offsets[1:][line_text]) if size else begin
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    lines = Words(data, begin[filled], end[filled], words.bounds).hashes()
    line_text = line_text[filled]
    order = np.lexsort((lines, line_text))
    lines, line_text = lines[order], line_text[order]
    repeats = line_text[1:][(lines[1:] == lines[:-1]) & (line_text[1:] == line_text[:-1])]

    # Runs of five words that occur twice; every word in one of them counts once.
    run, owner = window_hashes(words, words.hashes(), 5)
    first = words.bounds[owner] + np.arange(len(run)) - np.searchsorted(owner, owner)
    long = counts[owner] >= 5
    run, owner, first = run[long], owner[long], first[long]
    order = np.lexsort((run, owner))
    equal = (run[order][1:] == run[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = order[np.r_[False, equal] | np.r_[equal, False]] if len(order) else order
    marks = np.zeros(len(text) + 6, np.int64)
    marks[first[repeated]] += 1  # each run begins at another word
    marks[first[repeated] + 5] -= 1
    return {
        "n_words": counts,
        "word_chars": np.bincount(text, chars, size).astype(np.int64),
        "n_symbols": signs[offsets[1:]] - signs[offsets[:-1]],
        "n_dup_lines": np.bincount(repeats, minlength=size),
        "n_repeat_words": np.bincount(text, np.cumsum(marks)[: len(text)] > 0, size).astype(np.int64),
    }
