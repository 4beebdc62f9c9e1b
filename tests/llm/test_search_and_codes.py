"""Lexical search, sketches of near copies and vector codes, against plain versions over all rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthkit.llm.hyper_minhash import REGISTERS, by_chance, near_duplicates, registers
from growthkit.llm.lexical_search import search
from growthkit.llm.scratch import Scratch
from growthkit.llm.vector_codes import compress, nearest_entries
from growthkit.llm.words import mix

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranking(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    texts, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, terms in items.items():
        found = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * texts // total
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if c[t])
            if score:
                found.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_terms", [1 << 20, 30], ids=["one-block", "many-blocks"])
def test_search_ranks_as_a_scan_of_all_documents(spark, block_terms):
    r = random.Random(2)
    # Invented texts; frequent words, equal scores, odd blanks and letters, and a long text are among them.
    words = [f"w{i}" for i in range(80)] + ["Été", "ÉTÉ", "x-1", "the", "THE", "\x00nul"]
    docs = [(i, " ".join(r.choices(words, k=r.choice((1, 8, 50))))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "... !"), (None, "w1 w2 the"), (7, "w1 w2 the"), (7, "w1 w2 the"), (503, "w3 the " * 90_000)]
    rows = [(i, " ".join(r.choices(words, k=12))) for i in range(12)] + [(3, "w1 w2 the"), (3, "w1 w2 the"), (None, "w5"), (20, None), (21, "?"), (22, "unseen")]
    items = {}
    for item, text in rows:
        items.setdefault(item, set()).update(_terms(text))
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5).withColumn("item", F.lit("clash"))
    asked = spark.createDataFrame(rows, "item_id bigint, text string").withColumn("term", F.lit("clash"))
    assert sorted(map(tuple, search(df, asked, k=6, block_terms=block_terms).collect()), key=str) == _ranking(docs, items, 6)


def test_search_of_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(docs.limit(0), items).collect() == [] == search(docs, items.limit(0)).collect()


def _groups(texts, percent=80):
    sets = []
    for i, text in texts:
        w = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            both = len(x & y)
            if both and 100 * both >= percent * (len(x) + len(y) - both) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), i if not s else least[g], i == (i if not s else least[g]) if i is not None and (not s or least[g] is not None) else None)
                   for (i, s), g in zip(sets, group)), key=str)


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    r = random.Random(4)
    # Invented texts: edited copies that form chains, short texts that differ by a word, copies and a common passage.
    words = [f"w{i}" for i in range(2000)]
    rows = [(i, " ".join(r.choices(words, k=r.choice((2, 4, 7, 30, 200, 900))))) for i in range(60)]
    for i in range(60, 260):
        text = rows[r.randrange(40) if i < 160 else i - 1][1].split()
        for _ in range(r.randrange(0, 1 + max(1, len(text) // 12))):
            text[r.randrange(len(text))] = r.choice(words)
        rows.append((i, " ".join(text)))
    passage = r.choices(words, k=60)
    rows += [(300 + i, " ".join(passage + r.choices(words, k=30))) for i in range(60)]
    rows += [(400, None), (401, ""), (402, " \t"), (403, "ONE"), (404, "one"), (405, "x " * 50_000), (None, rows[5][1]), (None, "alone here"),
             (406, "one two"), (406, "one two")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("set_id", F.lit("clash"))
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == _groups(rows)


def test_edited_copies_without_links_are_not_compared_pair_by_pair(spark, monkeypatch):
    r, compared = random.Random(5), []
    # Invented texts: copies of one text, each with other words changed, so that hardly any two are similar enough.
    words = [f"w{i}" for i in range(3000)]
    base = r.choices(words, k=150)
    rows = []
    for i in range(160):
        text = list(base)
        for at in r.sample(range(150), 9 if i % 8 else 3):
            text[at] = r.choice(words)
        rows.append((i, " ".join(text)))
    keep = Scratch.keep

    def counted(self, df, name):
        out = keep(self, df, name)
        if name == "second-likely":  # pairs across groups; the first ones are a few for each text
            compared.append(out.count())
        return out

    monkeypatch.setattr(Scratch, "keep", counted)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == _groups(rows)
    assert len(compared) == 1 and compared[0] < 5 * len(rows)


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("size", [6, 60, 600, 20_000])
def test_registers_estimate_similarity(size):
    estimates = []
    for seed in range(40):
        hashes = mix(np.arange(4 * size, dtype=np.uint64) + np.uint64(seed * 10**9 + 1))
        a, b = np.sort(hashes[size:]), np.sort(hashes[:-size])
        chance = by_chance(np.array([len(a)]), np.array([len(b)]))[0]
        estimates.append(((registers(a) == registers(b)).mean() - chance) / (1 - chance))
    assert len(registers(a)) == REGISTERS and abs(np.mean(estimates) - 0.5) < 0.04


def test_slicing_finds_the_nearest_entry():
    r = np.random.default_rng(3)
    for dimensions, entries in ((1, 3), (8, 16), (5, 64)):
        points, book = r.integers(-40, 40, (3000, dimensions)), r.integers(-40, 40, (entries, dimensions))
        book[-1] = book[0]
        distance = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        nearest, best = nearest_entries(points, book)
        assert (nearest == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def _codes(rows, parts=8, entries=16):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.floor(4096 * np.array([r[1] for r in kept])).astype(np.int64).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in range(7):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]) if last < 6 else ():
            mine = x[code[:, p] == e, p]
            books[p, e] = mine.sum(axis=0) // len(mine) if len(mine) else books[p, e]
    error, by_label = distance.min(axis=2).sum(axis=1), Counter()
    for r, e in zip(kept, error):
        by_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c:02x}" for c in code[i]), int(error[i]), by_label[r[2]], digest) for i, r in enumerate(kept))


@pytest.mark.parametrize("n", [5, 900])
def test_codes_equal_plain_rounds(spark, n):
    v = np.random.default_rng(n).normal(size=(n, 16))
    v[1] = v[0]
    rows = [(i, x.tolist(), None if i % 7 == 0 else i % 3) for i, x in enumerate(v)]
    rows += [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [None] + [0.5] * 15, 1), (-4, [float("inf")] + [0.5] * 15, 1), (-5, [], 1), (4, v[4].tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(4).withColumn("code", F.lit("clash"))
    assert sorted(map(tuple, compress(df).collect())) == _codes(rows)


def test_codes_of_no_rows_and_of_too_large_numbers(spark):
    df = spark.createDataFrame([(1, [1e9] * 8, 0)], "vec_id bigint, embedding array<double>, label int")
    assert compress(df.limit(0)).collect() == []
    with pytest.raises(Exception, match="vector component beyond"):
        compress(df)
