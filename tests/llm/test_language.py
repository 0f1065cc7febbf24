import random
import zlib

import numpy as np

from workforge.llm import language

# Two made-up languages.
PARTS = {"aa": ["tion", "the", "ing", "er", "an"], "bb": ["ción", "que", "ña", "do", "rr"]}


def text(pick, lang, words):
    return " ".join("".join(pick.choices(PARTS[lang], k=pick.randint(1, 3))) for _ in range(words))


def test_gradients_match_differences():
    random_ = np.random.default_rng(0)
    network = language.ByteNetwork.fresh(["a", "b", "c"], 3, random_)
    network.weights = [w.astype(np.float64) for w in network.weights]
    windows, wanted = random_.integers(0, 5, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    # In double precision, so that small steps can be compared.
    loss = lambda: -np.log(np.stack([network.probabilities(windows)[:, k, w] for k, w in enumerate(wanted)])).mean()
    for weights, found in zip(network.weights, network.gradients(windows, wanted), strict=True):
        for _ in range(5):
            place = tuple(random_.integers(0, min(n, 5)) for n in weights.shape)
            weights[place] += 1e-2
            above = loss()
            weights[place] -= 2e-2
            below = loss()
            weights[place] += 1e-2
            assert abs((above - below) / 2e-2 - found[place]) < 2e-3


def test_held_out_accuracy_and_odd_rows(table):
    pick = random.Random(1)
    rows = [(k, text(pick, lang := pick.choice(["aa", "aa", "aa", "bb"]), pick.choice([5, 30, 300])), lang) for k in range(400)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 !", None), (None, text(pick, "aa", 30), None), (903, text(pick, "bb", 9), "")]
    docs = table(rows + odd, "doc_id long, text string, lang string").withColumnRenamed("source", "score")
    got = {r.doc_id: r for r in language.predict(docs, language.fit(docs)).collect()}
    assert len(got) == len(rows) + len(odd)
    unseen = [(got[k].lang_pred, lang) for k, _, lang in rows if zlib.crc32(str(k).encode()) % 4 == 2]
    assert np.mean([a == b for a, b in unseen]) > 0.97
    assert [(got[k].lang_pred, got[k].score) for k in (900, 901, 902)] == [("und", 0.0)] * 3
    assert got[None].lang_pred == "aa" and got[903].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(table):
    docs = table([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.predict(docs, language.fit(docs)).collect()] == ["und"]


def test_rare_languages_are_learned(table):
    pick = random.Random(2)
    rows = [(k, text(pick, lang := "bb" if k % 100 == 0 else "aa", 20), lang) for k in range(1000)]
    assert language.fit(table(rows, "doc_id long, text string, lang string"), sample=5).languages == ["aa", "bb"]
