"""Sharding, mixing, decontamination and near duplicates against brute-force versions."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slotwise.llm import dart_minhash, decontaminate, mixing, sharding
from slotwise.llm.words import split_words, window_hashes


def test_permutation_is_one_to_one(spark):
    for total in (1, 2, 3, 10, 97, 1000):
        found = [r.p for r in spark.range(total).select(sharding.permuted(F.col("id"), total, 5).alias("p")).collect()]
        assert sorted(found) == list(range(total))


def test_shards_are_equal_gapless_and_repeatable(odd_documents, no_documents):
    rows = sharding.shard_rows(odd_documents, 3).collect()
    shards = Counter(r["shard"] for r in rows)
    assert len(rows) == 8 and max(shards.values()) - min(shards.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in shards.items())
    again = sharding.shard_rows(odd_documents.repartition(5), 3)
    assert Counter((r.doc_id, r.text, r.shard, r.slot) for r in again.collect()) == Counter((r.doc_id, r.text, r.shard, r.slot) for r in rows)
    assert sharding.shard_rows(no_documents, 3).count() == 0


def test_budget_fit_is_as_near_as_any_choice():
    random = np.random.default_rng(3)
    for _ in range(60):
        sizes = np.sort(random.choice(np.arange(0, 30), 4, replace=False))
        counts = random.integers(1, 4, 4)
        budget = int(random.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fit_budget(sizes, counts, budget)
        sums = {sum(s * n for s, n in zip(sizes, c)) for c in itertools.product(*(range(n + 1) for n in counts))}
        assert (taken <= counts).all() and (taken * sizes).sum() == max(s for s in sums if s <= budget)


def test_mix_meets_targets(spark, words, odd_documents, no_documents):
    rows = [(i, words(1 + i % 17), "big" if i % 4 else "small") for i in range(400)] + [(999, "word " * 9, None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total = sum(r["size"] for r in mixed)
    targets = {r.source: (r.target, r.source_size) for r in mixed}
    # The null source stops at 3 times its 9 words; the others share the rest 5 to 2, until "small" is full.
    assert targets[None] == (27.0, 9) and abs(sum(t for t, _ in targets.values()) - total) < 1e-6
    for source, (target, size) in targets.items():
        assert target <= 3 * size and abs(sum(r.copies * r["size"] for r in mixed if r.source == source) - target) <= 1.5
    assert len(mixed) == 401 and mixing.mix_sources(odd_documents).count() == 8 and mixing.mix_sources(no_documents).count() == 0


def test_search_finds_what_a_full_scan_finds(words):
    index = decontaminate.build_index(list(range(30)), [words(n) for n in range(5, 35)])
    split = split_words(pa.array([words(60) for _ in range(40)]))
    term = decontaminate.find_terms(index, split.hashes())
    owner, entries = split.text_index(), len(index.item)
    full = np.zeros((40, entries))
    for text in range(40):
        own = np.isin(index.posting // entries, term[(owner == text) & (term >= 0)])
        full[text] = np.bincount(index.posting[own] % entries, index.weight[own], entries)
    for threshold in (0.1, 0.3):
        query, entry, score = decontaminate.search(index, owner[term >= 0], term[term >= 0], np.zeros(40, bool), threshold)
        assert set(zip(query, entry)) == set(zip(*np.nonzero(full >= threshold))) and np.allclose(full[query, entry], score)


def test_leaks_are_found_in_long_texts_and_clean_ones_stay(spark, words, odd_documents, no_documents):
    question, answer = words(30) + ".", words(12) + "."
    items = spark.createDataFrame([(7, f"{question} {answer}"), (8, None), (9, "")], "item_id long, text string")
    documents = spark.createDataFrame([(1, f"{words(500)} {question.upper()}  {answer} {words(90)}"), (2, f"{words(300)} {question} {words(50)}"), (3, words(400)), (4, None)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents, items).collect()] == [(1, 7)]
    assert {r.doc_id for r in decontaminate.drop_leaks(documents, items).collect()} == {2, 3, 4}
    assert decontaminate.drop_leaks(odd_documents, items).count() == 8 and decontaminate.find_leaks(no_documents, items).count() == 0


def test_short_answers_are_found_whatever_surrounds_them(spark, words):
    # Made-up items and noise: signs or a word right after the answer, and upper-case letters with accents.
    question = f"{words(20)} été où. "
    items = spark.createDataFrame([(1, question + "Ouai et éè.")], "item_id long, text string")
    copies = [question + "Ouai et éè.$$$ rehe***", question + "Ouai et éè.Next", (question + "Ouai et éè.").upper(), question + "Ouai et éèx", f"«{question}» — “Ouai et éè”…"]
    texts = [f"{words(70)} {copy} {words(70)}" for copy in copies] + [f"{question} Another one entirely."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(documents, items).collect()} == set(range(5))
    assert [r.doc_id for r in decontaminate.drop_leaks(documents, items).collect()] == [5]
    broken = documents.select("doc_id", F.expr("cast(concat(cast(text as binary), X'FF') as string)").alias("text"))
    assert decontaminate.find_leaks(broken, items).count() == 5


def test_signatures_agree_as_often_as_texts_are_similar(words):
    base = words(600).split()
    changed = [w if i % 40 else "new" for i, w in enumerate(base)]
    texts = pa.array([" ".join(base), " ".join(changed)])
    similar = dart_minhash.weighted_jaccard(texts[:1], texts[1:], 5)[0]
    shingles = [Counter(zip(*(t[k:] for k in range(5)))) for t in (base, changed)]
    assert similar == sum((shingles[0] & shingles[1]).values()) / sum((shingles[0] | shingles[1]).values())
    split = split_words(texts)
    signatures, _ = dart_minhash.dart_signatures(*window_hashes(split, split.hashes(), 5), 2, 4000)
    assert abs((signatures[0] == signatures[1]).mean() - similar) < 0.04


def test_near_duplicate_classes(spark, words, odd_rows):
    base = words(300).split()
    chain = [" ".join(base[k * 12 :] + [f"end{i}" for i in range(k * 12)]) for k in range(3)]  # each like the next
    rows = [(10 + i, text) for i, text in enumerate(chain)] + [(20, chain[0]), (30, words(300))] + [(r[0], r[1]) for r in odd_rows]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = dart_minhash.near_duplicate_classes(documents).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(rows) and {classes[i] for i in (10, 11, 12, 20)} == {10}
    assert all(classes[i] == i for i in (30, 1, 2, 4, 5, 6, 7, None))
    kept = [r.doc_id for r in dart_minhash.drop_near_duplicates(documents).collect()]
    assert Counter(kept) == Counter([10, 30, 1, 2, 4, 5, 6, 7, None])


def test_large_groups_of_changed_copies_match_all_pairs(spark, words):
    # Made-up copies of a text that is not itself there, changed so much that only some are linked, and copies of one of them.
    random = np.random.default_rng(5)

    def changed(text, share):
        return [f"x{random.integers(1 << 40)}" if random.random() < share else word for word in text]

    base = words(400).split()
    texts = [changed(base, share) for share in np.linspace(0.002, 0.06, 90)]
    texts += [changed(texts[80], 0.005) for _ in range(40)]
    texts = [" ".join(text) for text in texts]
    left, right = np.triu_indices(len(texts), 1)
    similar = dart_minhash.weighted_jaccard(pa.array([texts[i] for i in left]), pa.array([texts[i] for i in right]), 5) >= 0.8
    lowest = np.arange(len(texts))
    for _ in texts:
        for a, b in zip(left[similar], right[similar]):
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicate_classes(documents).collect()}
    assert len(set(lowest.tolist())) > 10 and found == dict(enumerate(lowest.tolist()))


def test_all_similarities_match_single_pairs(words):
    texts = [words(n) for n in (40, 41, 60)] + ["a b " * 30, "b a " * 25, "short one", ""]
    texts += [texts[0] + " more", texts[3] + "end"]
    found = dart_minhash.all_similarities(pa.chunked_array([texts]), pa.chunked_array([texts[::-1]]), 5)
    for row, text in zip(found, texts):
        assert np.array_equal(row, dart_minhash.weighted_jaccard(pa.array([text] * len(texts)), pa.array(texts[::-1]), 5))


def test_families_with_few_links_match_all_pairs(spark, words, monkeypatch):
    # Made-up families of copies whose changes leave most pairs just below the similarity and some just above it.
    monkeypatch.setattr(dart_minhash, "SIDE_RUNS", 60_000)  # several matrices for each family
    texts, lowest = [], []
    left, right = np.triu_indices(150, 1)
    for seed in range(4):
        random, base = np.random.default_rng(seed), words(604).split()
        family = [" ".join(f"x{random.integers(1 << 40)}" if random.random() < 0.0145 else word for word in base) for _ in range(150)]
        similar = dart_minhash.weighted_jaccard(pa.array([family[i] for i in left]), pa.array([family[i] for i in right]), 5) >= 0.8
        own = np.arange(150)
        for a, b in zip(left[similar], right[similar]):
            own[own == max(own[a], own[b])] = min(own[a], own[b])
        lowest += (own + len(texts)).tolist()
        texts += family
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicate_classes(documents).collect()}
    assert len(set(lowest)) > 40 and found == dict(enumerate(lowest))
