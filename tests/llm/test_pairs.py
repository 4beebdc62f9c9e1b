"""Near copies, benchmark items in documents, and nearest vectors, against plain comparisons of all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthkit.llm.decontamination import _rarer, align, contaminated
from growthkit.llm.near_copies import near_copies
from growthkit.llm.neighbours import nearest

VOCABULARY = [f"w{i}" for i in range(3000)]


def _texts():
    """Invented texts: ordinary ones, edited copies of some, short, blank and missing ones."""
    r = random.Random(5)
    rows = [(i, " ".join(r.choices(VOCABULARY, k=r.choice((6, 12, 60, 300))))) for i in range(60)]
    for i in range(60, 140):
        words = rows[r.randrange(12)][1].split()
        for _ in range(r.randrange(0, 4)):
            words[r.randrange(len(words))] = r.choice(VOCABULARY)
        rows.append((i, " ".join(words)))
    return rows + [(200, None), (201, ""), (202, " \n\t"), (203, "one TWO"), (204, "One two"), (205, "x " * 50_000)]


def _shared_passage():
    """Invented short texts around one passage, some of them copies with a changed word."""
    r = random.Random(6)
    passage = r.choices(VOCABULARY, k=34)
    rows = []
    for i in range(240):
        own = r.choices(VOCABULARY, k=r.randrange(8, 24))
        rows.append((3 * i, " ".join(own[:4] + passage + own[4:])))
        if i % 4 == 0:
            own[-1] = "changed"
            rows.append((3 * i + 1, " ".join(own[:4] + passage + own[4:])))
    return rows


@pytest.mark.parametrize("rows", [_texts(), _shared_passage()], ids=["edited", "shared-passage"])
def test_near_copies_match_a_comparison_of_all_pairs(spark, rows):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("set_id", F.lit("clash"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_of_no_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id bigint, text string")
    assert near_copies(docs.limit(0)).collect() == []
    assert sorted(map(tuple, near_copies(docs).collect()), key=str) == [(3, 2, 3), (3, 2, 3), (None, 2, 3)]


def test_contaminated_finds_edited_items_and_leaves_others(spark):
    r = random.Random(1)
    item = r.choices(VOCABULARY, k=40)
    edited = item[:10] + ["new"] + item[10:25] + item[27:]
    noise = r.choices(VOCABULARY, k=400)
    docs = spark.createDataFrame([(1, " ".join(noise[:200] + item + noise[200:])), (2, " ".join(edited)), (3, " ".join(noise)),
                                  (4, None), (5, ""), (None, " ".join(item).upper())], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id bigint, text string")
    found = {(x["doc_id"], x["item_id"]): x for x in contaminated(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7), (None, 7)}
    assert found[1, 7]["score"] == 1 and (found[1, 7]["first_word"], found[1, 7]["last_word"]) == (200, 239)
    assert contaminated(docs, items.limit(0)).collect() == [] == contaminated(docs.limit(0), items).collect()


def test_nearest_is_exact_without_relaxing_and_close_with(spark):
    r = np.random.default_rng(0)
    v = r.normal(size=(1500, 8)).round(3)
    v[10] = v[11]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    want = {}
    for q in range(0, 1500, 20):
        s = v @ v[q]
        s[q] = -np.inf
        want[q] = np.lexsort((np.arange(1500), -s))[:20].tolist()
    for relax, least in ((1.0, 1.0), (1.3, 0.9)):
        got = {}
        for x in nearest(df, F.col("vec_id") % 20 == 0, relax=relax).orderBy("query_id", "rank").collect():
            got.setdefault(x["query_id"], []).append(x["vec_id"])
        assert got.keys() == want.keys()
        assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= least
    assert nearest(df.limit(0), F.lit(True)).collect() == []


def test_edited_items_of_a_common_template_are_found(spark):
    # Invented items: 20 equal ones, and 20 that differ in their last words.
    r = random.Random(9)
    same, frame = r.choices(VOCABULARY, k=40), r.choices(VOCABULARY, k=34)
    items = [same] * 20 + [frame + r.choices(VOCABULARY, k=6) for _ in range(20)]
    edited = [["new" if k % 5 == shift else w for k, w in enumerate(x)] for x in (same, items[-1]) for shift in range(5)]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(edited)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()}
    assert {(d, i) for d in range(5) for i in range(20)} | {(d, 39) for d in range(5, 10)} <= found


def _edited(words, kind, every, shift):
    """The words with every so manieth changed, removed, or followed by another."""
    out = []
    for k, w in enumerate(words):
        hit = k % every == shift
        out += [w] if not hit else {"changed": ["new"], "removed": [], "added": [w, "new"]}[kind]
    return out


def test_regularly_edited_items_are_found_as_by_aligning_all_pairs(spark):
    # Invented items; all hold one phrase, which most documents hold too.
    r = random.Random(12)
    phrase = r.choices(VOCABULARY, k=6)
    items = [r.choices(VOCABULARY, k=k) + phrase + r.choices(VOCABULARY, k=k) for k in (6, 9, 17, 17, 30)]
    docs = [_edited(x, kind, every, shift) for x in items for kind in ("changed", "removed", "added")
            for every in (3, 4, 5) for shift in range(every)]
    docs += [r.choices(VOCABULARY, k=50) + phrase + r.choices(VOCABULARY, k=50) for _ in range(100)]
    number = {w: i for i, w in enumerate([*VOCABULARY, "new"])}
    coded = [np.array([number[w] for w in x]) for x in docs]
    want = {(d, i) for d, x in enumerate(coded) for i, own in enumerate(items)
            if align(np.array([number[w] for w in own]), x)[0] >= len(own) / 2}
    got = contaminated(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id bigint, text string"),
                       spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string"))
    assert len(want) > 120 and {(x["doc_id"], x["item_id"]) for x in got.collect()} == want


def test_a_phrase_of_many_items_joins_none_of_them(spark):
    # Invented seeds: ten places an item, of which every item shares the first one.
    seeds = spark.range(1000).select(F.col("id").alias("pid"), F.lit(0).alias("shape"), F.lit(10).alias("n"), F.lit(1).alias("times"),
                                     F.explode(F.expr("transform(sequence(0, 9), k -> if(k = 0, -1, 10 * id + k))")).alias("seed"))
    asked = seeds.select("seed").unionAll(spark.range(50).select(F.lit(-1).cast("bigint")))
    kept = _rarer(seeds, asked)
    assert kept.where("seed = -1").count() == 0 and kept.count() == 9000


def test_common_phrases_are_no_short_items(spark):
    docs = [(1, "He is the president of the United States and lives there"), (2, "so what is the capital of the united states? Guess"),
            (3, "Ask what is the capital of the region first")]
    benchmark = spark.createDataFrame([(1, "What is the capital of the United States?")], "item_id bigint, text string")
    found = contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    assert [(r["doc_id"], r["score"]) for r in found] == [(2, 1.0)]


@pytest.mark.parametrize("case", ["plain", "one-long", "tiny", "mixed-lengths"])
def test_nearest_is_exact_for_vectors_of_any_length(spark, case):
    r = np.random.default_rng(7)
    v = r.normal(size=(1400, 12))
    v[30:60] = v[30]
    if case == "one-long":
        v[5] *= 1e8
    if case == "mixed-lengths":
        v *= 10.0 ** r.uniform(-4, 4, size=(len(v), 1))
    v = v * 1e-9 if case == "tiny" else v
    # Queries 40 and 100 are given twice: each row gets its whole answer.
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(i, v[i].tolist()) for i in (40, 100)]
    ids, every = np.array([i for i, _ in rows]), np.array([x for _, x in rows])
    want = []
    for q in np.flatnonzero(ids % 20 == 0):
        score = np.einsum("ij,ij->i", every, np.broadcast_to(every[q], every.shape))
        others = np.flatnonzero(ids != ids[q])
        best = others[np.lexsort((ids[others], -score[others]))][:20]
        want += [(int(ids[q]), rank, int(ids[b]), float(score[b])) for rank, b in enumerate(best, 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("row", F.lit("clash"))
    assert sorted(map(tuple, nearest(df, F.col("vec_id") % 20 == 0).collect())) == sorted(want)
