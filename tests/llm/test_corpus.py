"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fennec.llm import byte_pairs, decontamination, exact_dedup, html_text, jaccard_join, katz, pseudonyms
from fennec.llm import quality, sharding, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: random ones, exact and near copies, shared passages, empty, null and long ones."""
    rng = random.Random(3)
    words = ["the", "of", "Ünder", "a", *("w%d" % i for i in range(400))]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base, out = draw(60), draw(300), {}
    for i in range(60):
        own = draw(rng.choice([0, 1, 3, 4, 5, 12, 40, 200]))
        if i % 5 == 0:
            own[len(own) // 2:len(own) // 2] = passage
        if i % 7 == 0:
            own = list(base)
            for _ in range(i // 7):
                own[rng.randrange(300)] = "edit%d" % rng.randrange(10**6)
        out[i] = rng.choice([" ", "  ", "\n", "\t "]).join(own)
    return out | {60: None, 61: "", 62: " \n ", 63: out[7], 64: out[7].replace(" ", "\n"), 65: " ".join(draw(9000))}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", 5) for i, t in texts.items()], SCHEMA).repartition(3)


def test_repeated_passages(docs, texts):
    cut = {i: SPACED.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[a:a + 35]) for w in cut.values() for a in range(len(w) - 34))
    want = set()
    for i, w in cut.items():
        gone = {a + k for a in range(len(w) - 34) if seen[tuple(w[a:a + 35])] > 1 for k in range(35)}
        want.add((i, len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    got = substring_dedup.remove_repeats(docs)
    assert {tuple(r)[:4] for r in got.collect()} == want
    assert all(sha(r.kept_text) == r.kept_sha256 for r in got.collect())


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = SPACED.findall((t or "").lower())
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the least id along the links
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {tuple(r) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == {(i, len(s), group[i]) for i, s in sets.items()}
    kept = {r.doc_id for r in jaccard_join.drop_near_duplicates(docs).collect()}
    assert kept == {i for i in sets if group[i] == i}


@pytest.mark.parametrize("exact", [False, True])
def test_every_pair_of_long_texts_at_the_threshold_is_linked(spark, exact):
    """Made-up pairs that share exactly 80 % of their n-grams, next to pairs that share one less."""
    rng = random.Random(11)
    rows, linked = [], set()
    for pair in range(400):
        shared = 4 * rng.randrange(30, 500)                  # n-grams in both; a quarter as many in only one
        apart = pair % 2
        words = ["p%dw%d" % (pair, i) for i in range(shared + 4 - apart)]
        left = rng.randrange(shared // 4 + 1)
        rows += [(2 * pair, " ".join(["a%d" % i for i in range(left)] + words)),
                 (2 * pair + 1, " ".join(words + ["b%d" % i for i in range(shared // 4 - left)]))]
        if not apart:
            linked.add(2 * pair + 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.near_duplicate_groups(docs, exact=exact).collect()
    assert {r.doc_id for r in got if r.component_id != r.doc_id} == linked
    assert all(r.component_id == r.doc_id - 1 for r in got if r.doc_id in linked)


def test_similar_texts_are_linked_whatever_the_hashes_of_their_ngrams(spark):
    """Made-up pairs whose common n-grams have odd hashes and whose others have even ones, or the reverse."""
    def grow(words, n, odd, name):
        for i in range(n):
            for k in range(1000):
                text = " ".join([*words[-4:], f"{name}{i}x{k}"])
                if len(words) < 4 or int(jaccard_join.mix(jaccard_join.ngram_sets(pa.array([text]))[0])[0]) % 2 == odd:
                    break
            words = [*words, f"{name}{i}x{k}"]
        return words
    rows = []
    for odd in (0, 1):
        common = grow([], 160 + 4, odd, f"p{odd}")            # 160 n-grams in both texts, 40 in one of them
        rows += [(2 * odd, " ".join(grow(common, 20, 1 - odd, "a"))),
                 (2 * odd + 1, " ".join(grow(common, 20, 1 - odd, "b")))]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(0, 0), (1, 0), (2, 2), (3, 2)}


def test_large_families_are_numbered_in_runs(spark):
    n = 3 * jaccard_join.ROWS + 5
    members = spark.range(n).selectExpr("id AS node", "id AS row", "id % 3 AS size", "7L AS family")
    blocks = jaccard_join._in_blocks(members, run=100)
    windows = re.findall(r"row_number\(\) windowspecdefinition\((.*?) ASC", blocks._jdf.queryExecution().toString())
    assert windows and all("run#" in w for w in windows)
    rows = sorted(blocks.collect(), key=lambda r: r.block)
    assert Counter(r.block for r in rows) == {0: jaccard_join.ROWS, 1: jaccard_join.ROWS, 2: jaccard_join.ROWS, 3: 5}
    sizes = [[r["size"] for r in rows if r.block == b] for b in range(4)]
    assert all(max(a) <= min(b) for a, b in zip(sizes, sizes[1:]))


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    got = {tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert got == {(i, min(g), len(g), i == min(g), sha(t)) for t, g in groups.items() for i in g}
    twice = docs.unionByName(docs.where("doc_id = 3"))
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(twice).collect()) == sorted(map(min, groups.values()))


def test_benchmark_passages(spark, docs, texts, monkeypatch):
    part = SPACED.findall(texts[0])
    items = [(1, " ".join(part[3:20])), (2, "W17, w18!"), (3, None), (4, "..."), (5, " ".join(part[10:30]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, t in items:
        w = cut(t)
        size = min(10, len(w))
        for a in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[a:a + size])].add(item)
    want = {}
    for i, t in texts.items():
        w, hit, found = cut(t), set(), set()
        for size in {len(x) for x in windows}:
            for a in range(len(w) - size + 1):
                if own := windows.get(tuple(w[a:a + size])):
                    found |= own
                    hit |= {*range(a, a + size)}
        want[i] = (len(w), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit))
    report = decontamination.contamination_report(docs, bench).drop("items")
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == want
    clean = decontamination.remove_contaminated(docs.withColumnRenamed("source", "hits"), bench)
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[4]}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)  # several passes
    report = decontamination.contamination_report(docs, bench).drop("items")
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == want


def test_benchmark_item_that_repeats_one_word(spark):
    bench = spark.createDataFrame([(1, "x " * 5000), (2, "x " * 12), (3, "y")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x " * 3000), (2, "x " * 9), (3, "a Y")], "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.contamination_report(docs, bench).collect()}
    assert got == {1: (3000, ["1", "2"]), 2: (0, []), 3: (1, ["3"])}


def test_benchmark_items_without_an_id(spark, docs, texts):
    passage = " ".join(SPACED.findall(texts[65])[40:60])
    bench = spark.createDataFrame([(None, passage), (2, passage[:80]), (None, None)], "item_id long, text string")
    for items, ids in ((bench, ["2"]), (bench.where("item_id is null"), [])):
        row = decontamination.contamination_report(docs.where("doc_id = 65"), items).first()
        assert row.contaminated and row.n_hit == 20 and row["items"] == ids and row.n_items == len(ids)
        assert row.items_sha256 == sha(",".join(ids))
        assert decontamination.remove_contaminated(docs.where("doc_id = 65"), items).count() == 0


def test_language_model(docs, texts):
    from pyspark.sql import functions as F

    got = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    cut = {i: [*SPACED.findall((t or "").lower()), None] for i, t in texts.items()}
    seen = Counter(w for i, ws in cut.items() if i % 4 != 1 for w in ws)
    total = sum(seen.values())
    for i, ws in cut.items():
        base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(w in seen for w in ws))
        assert got[i].train_tokens == total and abs(got[i].base_score - base) < 1e-6 and got[i].score < 0


def katz_by_hand(train: list[list]):
    """The probability of a word after another (0: the start of a text, None: its end), and all words."""
    ones, twos = Counter(w for ws in train for w in ws[1:]), Counter(p for ws in train for p in zip(ws, ws[1:]))
    total, follow = sum(ones.values()), defaultdict(dict)
    one, two = (katz.discounts(Counter(c.values())) for c in (ones, twos))
    kept = lambda n, factors: n * factors[n] if n <= katz.RARE else n
    single = {w: kept(n, one) / total for w, n in ones.items()}
    unseen = 1 - sum(single.values())
    for (a, b), n in twos.items():
        follow[a][b] = n

    def chance(a, b):
        if a not in follow:
            return single.get(b, unseen)
        size = sum(follow[a].values()) + 1
        if b in follow[a]:
            return kept(follow[a][b], two) / size
        left = 1 - sum(kept(n, two) for n in follow[a].values()) / size
        return left / (1 - sum(single[w] for w in follow[a])) * single.get(b, unseen)
    return chance, single


def test_language_model_uses_every_pair(docs, texts, monkeypatch):
    from pyspark.sql import functions as F

    cut = {i: [0, *SPACED.findall((t or "").lower()), None] for i, t in texts.items()}
    chance, words = katz_by_hand([ws for i, ws in cut.items() if i % 4 != 1])
    for a in [0, "never seen", *list(words)[:40]]:  # the chances after each word add up to one
        assert abs(sum(chance(a, b) for b in words) + chance(a, "never seen") - 1) < 1e-9
    want = {i: sum(np.log10(chance(*p)) for p in zip(ws, ws[1:])) for i, ws in cut.items()}
    for share, size in ((katz.SHARE, katz.BUCKET), (2e-3, 700), (1.0, 100)):  # all words are frequent, a few, none
        monkeypatch.setattr(katz, "BUCKET", size)
        monkeypatch.setattr(katz, "CHUNK", size)
        for r in katz.score_texts(docs, F.col("doc_id") % 4 == 1, share).collect():
            assert abs(r.score - want[r.doc_id]) < 1e-6 * max(1, -want[r.doc_id]), (share, r.doc_id)


def test_shards(docs, texts):
    rows = sharding.balanced_shards(docs, 3).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[7] == shard[63] and shard[60] == shard[61] and len(rows) == len(texts)
    for s in range(3):
        assert sorted(r.slot for r in rows if r.shard == s) == [*range(sum(r.shard == s for r in rows))]
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)


def test_shards_match_a_plain_heap(spark):
    import heapq
    import zlib

    # Made-up texts of very different sizes, some of them several times.
    rng = random.Random(6)
    rows = [(i, "x" * rng.choice([0, 3, 3, 50, 51, 700]) + str(rng.randrange(60))) for i in range(400)] + [(400, None)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    sizes = {t: len(ids) * (len(t) + 1) for t, ids in groups.items()}
    heap = [(0, shard) for shard in range(5)]
    for size in sorted(sizes.values(), reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got, loads = sharding.balanced_shards(docs, 5).collect(), Counter()
    for r in got:
        loads[r.shard] += r["size"]
    assert sorted(loads.items()) == sorted((shard, load) for load, shard in heap)
    assert all(len({r.shard for r in got if r.doc_id in ids}) == 1 for ids in groups.values())
    assert {r.doc_id: r.text_crc32 for r in got} == {i: zlib.crc32((t or "").encode()) for i, t in rows}


def test_token_digests(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    want = {}
    for i, t in texts.items():
        ids = known.encode(t or "", add_special_tokens=False).ids
        want[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                   sha(known.decode(ids, skip_special_tokens=False)))
    got = {r.doc_id: tuple(r)[1:] for r in byte_pairs.round_trip_digests(docs, path).collect()}
    assert got == want
    assert byte_pairs.round_trip_digests(docs.limit(0), path).count() == 0


def test_byte_pairs_match_the_public_library(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, known = byte_pairs.codec(byte_pairs.read_definition(path)), Tokenizer.from_file(path)
    rng = random.Random(1)
    signs = [*"abcde  \n\t\r\x1c\x85\xa0'sſİßéñ中字١²ⅷ😀\x00!?.,-_<|>", "<|endoftext|>", "'ll", " the", "aaaa"]
    odd = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    for text, ids in zip(odd, own.encode_batch(odd)):
        want = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == known.decode(want, skip_special_tokens=False)
    back = byte_pairs.decode(byte_pairs.encode(docs, path), path)
    at_once = byte_pairs.encode(docs, path, decoded=True)
    assert sorted(map(str, at_once.select(*back.columns).collect())) == sorted(map(str, back.collect()))
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in texts.items()}


def test_pseudonyms(spark):
    # Made-up personal data; none of it belongs to anyone.
    rows = ["card 4539148803436467, 4539 1488 0343 6467", "not a card: 4539148803436468", "+1 (017) 555-7713",
            "97.51.17.173", "1984-02-29 2023-02-30", "ann.34@mail7.example.com", "version 2.0, 3 of 17", None, ""]
    df = spark.createDataFrame([*enumerate(rows)], "id int, text string")
    first, again, other = ([r.text for r in pseudonyms.pseudonymise(df, key).orderBy("id").collect()]
                           for key in ("k", "k", "other"))
    assert first == again and first[:1] != other[:1]
    plain, spaced = re.fullmatch(r"card (\d{16}), (\d{4} \d{4} \d{4} \d{4})", first[0]).groups()
    digits = [int(c) for c in reversed(plain)]
    assert plain == spaced.replace(" ", "") != "4539148803436467"
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert [i for i, (a, b) in enumerate(zip(rows, first)) if a == b] == [1, 6, 7, 8]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", first[2]) and first[4].endswith(" 2023-02-30")


def account_is_valid(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_pseudonyms_of_national_phones_and_accounts(spark):
    # Made-up numbers and published sample accounts; none of them belongs to anyone.
    rows = ["call (407) 555-7710 or 407-555-7710, 407.555.7710.", "DE89370400440532013000, DE89 3704 0044 0532 0130 00 BANK",
            "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947", "FR14 4539 1488 0343 6467 is a card",
            "DE88370400440532013000", "107-555-7710 407-155-7710 1.407.555.7710 407-555-77101", "IT12 ROOMS", "(see 12)"]
    df = spark.createDataFrame([*enumerate(rows)], "id int, text string")
    got = [r.text for r in pseudonyms.pseudonymise(df, "k").orderBy("id").collect()]
    numbers = re.fullmatch(r"call \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})-(\d{3})-(\d{4}), (\d{3})\.(\d{3})\.(\d{4})\.", got[0])
    assert numbers[1] + numbers[2] + numbers[3] != "4075557710" and min(numbers[1][0], numbers[2][0]) > "1"
    assert numbers.groups()[:3] == numbers.groups()[3:6] == numbers.groups()[6:]
    plain, spaced = got[1].removesuffix(" BANK").split(", ")
    assert plain == spaced.replace(" ", "") != "DE89370400440532013000" and [*map(len, spaced.split())] == [4] * 5 + [2]
    for old, new in [(rows[1][:22], plain), *zip(rows[2:4], got[2:4])]:
        assert old != new and old[:2] == new[:2] and account_is_valid(old) and account_is_valid(new)
        assert [c.isdigit() for c in old] == [c.isdigit() for c in new]
    assert re.fullmatch(r"FR14 \d{4} \d{4} \d{4} \d{4} is a card", got[4]) and got[4] != rows[4]
    assert got[5:] == rows[5:]


def test_pseudonyms_of_national_phones_stay_different(spark):
    df = spark.range(3000).selectExpr("id", "concat('212-555-', lpad(id, 4, '0')) AS text")
    got = {r.text for r in pseudonyms.pseudonymise(df, "k").collect()}
    assert len(got) == 3000 and all(re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", t) for t in got)


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    # Made-up labels: shouted texts are bad, the others good.
    rows = [(i, " ".join(rng.choice(["one", "two", "three", "four"]) for _ in range(60)), "en", "s%d" % (i % 3), 300)
            for i in range(600)]
    rows = [(i, t.upper() if i % 4 == 0 else t, *rest) for i, t, *rest in rows] + [(600, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality.quality_scores(docs, labels).collect()}
    assert sum(got[i] == (i % 4 != 0) for i in range(400, 600)) >= 195 and 600 in got
    assert quality.keep_good(docs, labels.limit(0)).count() == 601


def test_quality_tells_many_sources_apart():
    import pyarrow as pa

    def rows(sources):
        return quality.metadata_features(pa.array(sources), pa.array(["en"] * len(sources)), pa.array([5] * len(sources)))
    sources, good = [f"site{i}" for i in range(500)], np.arange(500) % 2 == 0
    view = quality.BinnedClassifier(rows(sources), (0, 1))
    view.fit(rows(sources), good.astype(float))
    assert ((view.logit(rows(sources)) > 0) == good).all()
    new = view.logit(rows(["new1", "new2"]))
    assert new[0] == new[1] and abs(new[0]) < 0.01


def test_main_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <article><h1>Big &amp; small</h1><p>One<b>two</b>  three<br>four<p>Last <a href="x>y">link</a>
      <div class="comments"><p>I agree</p></div></article><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Big & small Onetwo three four Last link"
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize("wrapper", ["content-sidebar-wrap", "has-sidebar", "share", "widget search"])
def test_main_text_in_a_wrapper_named_like_a_frame(wrapper):
    text = " ".join(["Words of a long paragraph that belongs to the article."] * 6)
    page = f"""<body><nav><a href="/">Home</a></nav><div class="{wrapper}"><main><h1>Title</h1><p>{text}</p><p>{text}</p>
      </main></div><div class="comments"><article class="comment"><p>{text}</p></article></div></body>"""
    assert html_text.main_text(page) == f"Title {text} {text}"


def test_main_text_without_a_main_element():
    text = " ".join(["Words of a long paragraph that belongs to the article."] * 6)
    page = '<body><div class="{}"><h1>Title</h1><p>' + text + "</p><p>" + text + "</p></div></body>"
    assert html_text.main_text(page.format("has-sidebar")) == html_text.main_text(page.format("plain")) != ""


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    from pyspark.sql import functions as F

    for result in (substring_dedup.remove_repeats(none), jaccard_join.near_duplicate_groups(none),
                   exact_dedup.duplicate_groups(none), sharding.balanced_shards(none),
                   quality.quality_scores(none, labels), katz.score_texts(none, F.lit(False)),
                   decontamination.contamination_report(none, none.selectExpr("doc_id AS item_id", "text"))):
        assert result.count() == 0


def test_main_text_of_a_page_inside_a_form():
    text = " ".join(["Words of a long paragraph that belongs to the article."] * 6)
    page = f"""<body><form id="page"><nav><a href="/">Home</a></nav><article><header><h1>Title</h1></header><p>{text}</p>
      <p>{text}</p></article><form><p>Write to us</p></form></form><header><p>Our site</p></header></body>"""
    assert html_text.main_text(page) == f"Title {text} {text}"


def test_main_text_of_a_table(spark):
    text = " ".join(["Words of a long paragraph that belongs to the article."] * 6)
    rows = [(1, "u", f"<article><p>{text}</p></article>", "x"), (2, None, None, None), (None, "", "", "y"),
            (2, "again", f"<article><p>{text} é</p></article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((tuple(r) for r in html_text.extract_main_text(pages).collect()), key=str)
    assert got == sorted([(1, "u", text, len(text)), (2, None, "", 0), (None, "", "", 0),
                          (2, "again", text + " é", len(text) + 2)], key=str)
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_known_texts_are_found_through_the_index_alone(docs, monkeypatch):
    from pyspark.sql import functions as F

    repeated = lambda: {r.doc_id for r in exact_dedup.duplicate_groups(docs).collect() if not r.kept}
    found, look_up = repeated(), exact_dedup.look_up
    monkeypatch.setattr(exact_dedup, "look_up", lambda digests, index: look_up(digests, index).withColumns(
        {c: F.lit(None).cast("long") for c in ("bucket", "slot")}))
    assert {63, 64} <= found and not {63, 64} <= repeated()


def test_duplicates_without_an_id(spark):
    rows = [(None, "a b"), (-1, "a  b"), (None, "c"), (None, "c"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS gone", "2 AS gone_id", "3 AS id_key", "4 AS first")
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in left.collect()))) == ["-1", "4", "None"]


def co_trained(seed: int, rounds: int) -> float:
    """Held-out AUC on made-up documents whose two views are each informative, with few labels."""
    rng = np.random.default_rng(seed)
    labels = (np.arange(6000) % 2).astype(float)
    views = [labels[:, None] * 1.2 + rng.normal(size=(6000, 4)) for _ in range(2)]

    def ask(classifiers, least, quota, step):
        found, answers, teacher = [], [], []
        for i, view in enumerate(classifiers):
            logit = view.logit(views[i][100:4000])
            for (label, sign), line in zip(quality.CLASSES, least[i]):
                sure = rng.permutation(np.flatnonzero(sign * logit >= line))[:200] + 100
                found.append(sure)
                answers.append(np.full(len(sure), label))
                teacher.append(np.full(len(sure), i))
        found = np.concatenate(found)
        return [v[found] for v in views], np.concatenate(answers), np.concatenate(teacher)
    model = quality.CoTrained([v[:100] for v in views], labels[:100], ask, ((), ()), rounds)
    ranks = np.argsort(np.argsort(model.score([v[4000:] for v in views])))
    return (ranks[labels[4000:] == 1].sum() - 1000 * 999 / 2) / 1e6


def test_views_learn_from_each_other():
    alone, together = ([co_trained(seed, rounds) for seed in range(5)] for rounds in (0, quality.ROUNDS))
    assert np.mean(together) > np.mean(alone) + 0.01 and max(np.subtract(alone, together)) < 0.01
