"""Searches and spelling variants against brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fennec.llm import lexical_search, spelling, vector_search
from fennec.llm.top_lists import TopLists

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_hand(docs, items, k):
    """Place, rank, id and score of the best documents, with plain Python integers."""
    cut = [(i, Counter(terms(t))) for i, t in docs]
    cut = [(i, c, sum(c.values())) for i, c in cut if c]
    count, length = len(cut), sum(n for _, _, n in cut)
    held = Counter(t for _, c, _ in cut for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in cut:
            m = 25 + 75 * n * count // length
            score = sum(int(1000 * math.log((2 * count + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=str_last)[:k], 1)]
    return sorted(out, key=repr)


def str_last(row):
    return row[0], row[1], row[2] or 0


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: long and short ones, many equal ones, empty, null and without an id."""
    rng = random.Random(5)
    words = ["The", "of", "Über", "a1", "don't", *(f"w{i}" for i in range(150))]
    draw = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, draw(rng.choice([1, 3, 20, 90]))) for i in range(300)]
    docs += [(i, docs[3][1]) for i in range(300, 340)] + [(None, docs[3][1]), (341, None), (342, ""), (343, " .,")]
    docs += [(344, draw(30_000)), docs[7], docs[7]]
    items = [(i, draw(12)) for i in range(30)] + [(30, None), (31, ""), (None, docs[3][1]), (33, "nowhere"),
                                                   (34, "w1 " * 500), (5, draw(4))]
    return docs, items


def test_best_documents(spark, corpus):
    docs, items = corpus
    want = best_by_hand(docs, items, 10)
    tables = [spark.createDataFrame(rows, f"{name} long, text string, rank int, id int, n int")
              for name, rows in (("doc_id", [(*r, 1, 1, 1) for r in docs]), ("item_id", [(*r, 1, 1, 1) for r in items]))]
    for block in (lexical_search.BLOCK_TERMS, 40):  # one block of items, and many
        got = lexical_search.best_documents(tables[0].repartition(3), tables[1], block_terms=block)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=repr) == want
    for empty in ((tables[0].limit(0), tables[1]), (tables[0], tables[1].limit(0))):
        assert lexical_search.best_documents(*empty).count() == 0


def test_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 2**40, (3, 50))
    impacts = rng.integers(0, 1000, (50, 4))
    assert (lexical_search.exact_product(weights, impacts) == weights @ impacts).all()


def test_tiles_keep_all_ties():
    lists = TopLists(1, 3, least=1)
    for ids in ([9, 8, 7, 6, 5], [1, 2, 30, 31, 32]):
        lists.add_tile(np.full((1, 5), 4), np.array(ids), np.zeros(5, bool))
    assert lists.id.tolist() == [1, 2, 5]


def vectors_by_hand(rows, k, step, scale):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in usable:
        if i is None or i % step:
            continue
        scores = [(-sum(a * b for a, b in zip(v, w)), j is None, j or 0) for j, w in usable if j != i and len(v) == len(w)]
        out += [(i, rank, None if none else j, -s) for rank, (s, none, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("tile", [vector_search.TILE_VALUES, 400])
@pytest.mark.parametrize("spread", [0.2, 900.0, 1e5])
def test_nearest_vectors(spark, monkeypatch, tile, spread):
    from pyspark.sql import functions as F

    monkeypatch.setattr(vector_search, "TILE_VALUES", tile)
    rng = random.Random(int(spread))
    draw = lambda n: [rng.gauss(0, spread) * (10 if k % 5 == 0 else 0.3) for k in range(n)]
    rows = [(i, draw(12)) for i in range(400)]
    rows += [(i, rows[20][1]) for i in range(400, 420)] + [(None, rows[20][1]), (430, None), (440, [])]
    rows += [(450, [1.0] * 11 + [None]), (460, [math.nan] * 12), (470, [math.inf] * 12), (480, draw(3)), (481, draw(3))]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows], "vec_id long, embedding array<double>, id int, vector int")
    run = lambda df, **more: vector_search.nearest_vectors(df, F.col("vec_id") % 10 == 0, scale=256.0, **more)
    got = run(df.coalesce(1), block_bytes=2000 if tile == 400 else vector_search.BLOCK_BYTES)
    want = vectors_by_hand(rows, 5, 10, 256)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert run(df.limit(0)).count() == 0


def test_non_essential_terms_are_only_looked_up_for_some(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(0, 1, (4000, 30)) * np.geomspace(500, 1, 30))
    queries, lists = vectors[:20], TopLists(20, 5)
    offered, add = [], TopLists.add
    monkeypatch.setattr(TopLists, "add", lambda self, query, *rest: (offered.append(len(query)), add(self, query, *rest)))
    for low in range(0, 4000, 1000):
        tile = slice(low, low + 1000)
        vector_search.match_tile(lists, 0, queries, np.arange(20), vectors[tile], np.arange(4000)[tile], np.zeros(1000, bool))
    scores = (queries @ vectors.T).astype(int)
    scores[np.arange(20), np.arange(20)] = -2**62
    assert (lists.score.reshape(20, 5) == -np.sort(-scores, axis=1)[:, :5]).all()
    assert sum(offered) < 1000


def variants_by_hand(texts, ratio):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.encode().lower().decode()])
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    out, forms = {}, {}
    for w, n in counts.items():
        own = sorted((-counts[v], v) for v in counts if near(w, v))
        forms[w] = own[0][1] if own and -own[0][0] >= ratio * n else None
        out[w] = [n, len(own)]
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (w, forms[w], root, *out[w], forms[w] and counts[forms[w]])
    return sorted(out.values(), key=repr)


def test_spelling_variants(spark):
    # Made-up words with letters left out, doubled or replaced, some of them very long.
    rng = random.Random(4)
    letters = "abcÀéÿ×"
    base = ["".join(rng.choice(letters) for _ in range(n)) for n in (7, 7, 8, 8, 9, 12, 63, 64, 65, 300)] + ["aaaaaaaa"]
    texts = []
    for word in base:
        texts.append(" ".join([word.upper() if word.isascii() else word] * 400))
        for _ in range(40):
            i, new = rng.randrange(len(word)), rng.choice(letters)
            edited = rng.choice([word[:i] + word[i + 1:], word[:i] + new + word[i + 1:], word[:i] + new + word[i:]])
            texts.append("1".join([edited] * rng.choice([1, 2, 3, 30])))
    texts += ["kitchens " * 400, "kitchenz " * 30, "kitcheyz " * 2]
    rows = [(i, t, 1, 1) for i, t in enumerate(texts + [None, "", "short words only"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, place int").repartition(3)
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = variants_by_hand(texts, 10)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert sum(w[1] is not None for w in want) > 100 and any(w[2] != w[1] for w in want if w[1])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_groups_hold_one_word_per_letter():
    seen = defaultdict(list)
    for word in ("abcdefg", "abxdefg", "abydefg", "abdefg"):
        for keys, roles in spelling.rotations(word):
            for key, role in zip(keys, roles):
                seen[key].append((word, role))
    assert max(map(len, seen.values())) == 4
