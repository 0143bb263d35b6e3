"""Hyperdimensional language profiles on made-up texts."""

import random

import numpy as np

from slotwise.llm import languages as L


def texts(letters, number, seed):
    """Made-up words from a few syllables of their own."""
    pick = random.Random(seed)
    syllables = [a + b for a in letters for b in "aeiou"]
    return [" ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(pick.randint(3, 60))) for _ in range(number)]


def test_runs_of_letters():
    keys, text = L.letter_runs(["Ab, 12 c!", None, "", "7 ?", "É"])
    spelled = ["".join(chr(int(key) >> shift & 0x1FFFFF) for shift in (42, 21, 0)) for key in keys]
    assert list(zip(text, spelled)) == [(0, " ab"), (0, "ab "), (0, "b c"), (0, " c "), (4, " é ")]


def test_bundle_is_the_sum_of_bound_letters():
    """Binding entry by entry: products of the letters' vectors, permuted by their distance from the last one."""
    def letter(sign):
        return L.bound(np.array([ord(sign)], np.uint64) | np.uint64(0))[0] * blank

    blank = np.ones(L.SIZE, np.float32)
    keys, text = L.letter_runs(["abcab abd", "xy"])
    total = L.bundles(keys, text, 2)
    assert (total[0] == L.bound(keys[text == 0]).sum(axis=0)).all() and (total[1] == L.bound(keys[text == 1]).sum(axis=0)).all()
    forward, backward = L.bound(L.letter_runs(["ab"])[0]), L.bound(L.letter_runs(["ba"])[0])
    assert abs(forward[0] @ backward[0]) < 0.2 * L.SIZE and set(np.unique(forward)) == {-1, 1}
    assert abs(letter("a") @ letter("b")) < 0.2 * L.SIZE


def test_bundles_in_parts(monkeypatch):
    keys, text = L.letter_runs(texts("bdg", 20, 1))
    whole = L.bundles(keys, text, 20)
    monkeypatch.setattr(L, "LETTERS", 100)
    monkeypatch.setattr(L, "RUNS", 7)
    assert (L.bundles(keys, text, 20) == whole).all()


def test_held_out_texts_get_their_language(spark):
    rows = [(text, lang) for lang, letters in (("xa", "bdgk"), ("xb", "lmnk"), ("xc", "żшق")) for text in texts(letters, 60, lang)]
    learned, asked = rows[::2], rows[1::2]
    names, profiles = L.learn_profiles(spark.createDataFrame([*learned, (None, "xa"), ("bo", None)], "text string, lang string").repartition(5))
    assert names == ["xa", "xb", "xc"]
    found = L.identify_languages(spark.createDataFrame(asked, "text string, lang string"), names, profiles).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97 and all(0 < r.score <= 1 for r in found)


def test_odd_texts(spark, odd_documents, odd_rows, no_documents):
    names, profiles = L.learn_profiles(odd_documents)
    found = L.identify_languages(odd_documents.withColumnRenamed("label", "score"), names, profiles).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", None: "und", 4: "de", 5: "en", 6: "en", 7: "fr"}
    assert all(r.score == 0 for r in found if r.lang_pred == "und")
    nothing = L.learn_profiles(no_documents)
    assert nothing[0] == [] and {r.lang_pred for r in L.identify_languages(odd_documents, *nothing).collect()} == {"und"}
    assert L.identify_languages(no_documents, names, profiles).count() == 0
