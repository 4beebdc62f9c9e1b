"""Language of web pages, from several kinds of evidence in one Bayesian estimate.

* The visible text, by a letter model of each language.
* The language that the markup declares and the one named in the address.  How far
  these can be trusted is learned from the pages: how often each declared language
  goes with each language of the text.
* The host.  Its other pages give a prior, smoothed by that of all hosts with the
  same ending, which in turn is smoothed by that of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.letters import count_grams, letter_grams, witten_bell
from growthkit.llm.scratch import Scratch
from growthkit.llm.words import batches

ORDER = 3
#: Texts of known language, about, from which the letter models learn.
SAMPLE_DOCUMENTS = 10_000
#: Neighbouring letters depend on each other, so a long text counts like this many independent ones.
MOST_EVIDENCE = 60
#: Pages that a prior counts like, against the pages of a host or of an ending.
STRENGTH = 5.0

_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def letter_models(texts: DataFrame, languages: list[str], text: str, lang: str) -> np.ndarray:
    """Log-probability of every gram in every language."""
    number = F.array_position(F.array(*map(F.lit, languages)), F.col(lang)).cast("int") - 1
    known = texts.where(F.col(lang).isin(languages)).select(F.col(text).alias("text"), number.alias("class"))
    counts = count_grams(known, len(languages), ORDER).toPandas()
    grams, out = counts["gram"].to_numpy(np.int64), []
    for k in range(len(languages)):
        p = np.full(1, 1 / 32, np.float32)
        for order in range(1, ORDER + 1):
            size = 1 << (5 * order)
            p = witten_bell(np.bincount(grams & (size - 1), counts[f"n{k}"], size), p)
        out.append(np.log(np.maximum(p, 1e-9)))
    return np.stack(out)


def _share(logs: np.ndarray) -> np.ndarray:
    p = np.exp(logs - logs.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def page_languages(pages: DataFrame, texts: DataFrame, id: str = "page_id", url: str = "url", html: str = "html",
                   text: str = "text", lang: str = "lang") -> DataFrame:
    """The language of every page: its id, ``lang``, ``confidence`` (0 to 1), ``text_lang`` and ``declared``.

    ``texts`` has texts of known language; these are the languages that pages can
    have.  ``text_lang`` is what the text alone suggests (NULL without any text).
    NULL pages and addresses give no evidence, so the priors decide.  Without texts
    of known language every result is NULL.  Repeated rows are judged as often as
    they occur.
    """
    spark = pages.sparkSession
    languages = sorted(r[0] for r in texts.where(F.col(lang).isNotNull()).select(lang).distinct().collect())
    kind = pages.schema[id].dataType.simpleString()
    if not languages:
        none = F.lit(None)
        return pages.select(id, none.cast("string").alias("lang"), none.cast("double").alias("confidence"),
                            none.cast("string").alias("text_lang"), none.cast("string").alias("declared"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, texts.count()))
    models = spark.sparkContext.broadcast(letter_models(texts.sample(share, seed=1), languages, text, lang))
    names = F.array(*map(F.lit, languages))
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#:]*)", 1))
    rows = pages.select(
        F.col(id).alias("id"), host.alias("host"), F.substring_index(host, ".", -1).alias("ending"),
        F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)).alias("declared"),
        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*/([A-Za-z]{2})(?:[/?#]|$)", 1)).alias("named"),
        F.trim(F.regexp_replace(F.coalesce(html, F.lit("")), _MARKUP, " ")).alias("text"))
    # 0: nothing said, or a language that no text is known for.
    rows = rows.withColumns({c: F.array_position(names, F.when(F.col(s) != "", F.col(s))).cast("int")
                             for c, s in (("d", "declared"), ("a", "named"))}).fillna(0, ["d", "a"])

    def read(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(batches_in, "text"):
            grams, early, offsets = letter_grams(batch.column("text"), ORDER)
            logs = np.empty((batch.num_rows, len(models.value)))
            sizes = np.diff(offsets)
            for k, model in enumerate(models.value):
                steps = model[grams].astype(np.float64)
                steps[early] = 0
                sums = np.concatenate(([0.0], np.cumsum(steps)))
                logs[:, k] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(sizes, 1) * np.minimum(sizes, MOST_EVIDENCE)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "host", "ending", "declared", "d", "a")),
                 pa.array(sizes > 0), pa.array(list(_share(logs)), pa.list_(pa.float64()))],
                names=["id", "host", "ending", "declared", "d", "a", "has_text", "p"])

    scratch = Scratch(spark, "languages")
    read_pages = scratch.keep(rows.select("id", "host", "ending", "declared", "d", "a", "text").mapInArrow(
        read, f"id {kind}, host string, ending string, declared string, d int, a int, has_text boolean, p array<double>"),
        "pages")

    k = range(len(languages))
    total = F.array(*(F.sum(F.col("p")[i]) for i in k)).alias("n")
    seen = read_pages.where("has_text")
    hosts = scratch.keep(seen.groupBy("host", "ending").agg(total), "hosts")
    endings = scratch.keep(hosts.groupBy("ending").agg(F.array(*(F.sum(F.col("n")[i]) for i in k)).alias("m")), "endings")
    said = seen.groupBy("d", "a").agg(total).toPandas()  # at most (languages + 1) squared rows
    tables = {c: np.full((len(languages) + 1, len(languages)), 0.5) for c in ("d", "a")}
    overall = np.full(len(languages), 0.5)
    for d, a, n in said.itertuples(index=False):
        tables["d"][d] += n
        tables["a"][a] += n
        overall += n
    overall = overall / overall.sum()
    given = {c: np.log(t / t.sum(0)) for c, t in tables.items()}

    def fuse(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            p, n, m = (np.array([x or [0.0] * len(languages) for x in batch.column(c).to_pylist()]) for c in ("p", "n", "m"))
            has = batch.column("has_text").to_numpy(zero_copy_only=False)
            own = p * has[:, None]  # a page is no evidence for its own prior
            m, n = np.maximum(m - own, 0), np.maximum(n - own, 0)
            prior = (m + STRENGTH * overall) / (m.sum(1, keepdims=True) + STRENGTH)
            prior = (n + STRENGTH * prior) / (n.sum(1, keepdims=True) + STRENGTH)
            logs = np.log(np.maximum(p, 1e-30)) * has[:, None] + np.log(np.maximum(prior, 1e-12))
            for c in ("d", "a"):
                logs = logs + given[c][batch.column(c).to_numpy()]
            after = _share(logs)
            best, alone = after.argmax(1), p.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([languages[i] for i in best]), pa.array(after.max(1)),
                 pa.array([languages[i] if h else None for i, h in zip(alone, has)], pa.string()), batch.column("declared")],
                names=["id", "lang", "confidence", "text_lang", "declared"])

    # A host without any text still has the prior of its ending.
    out = read_pages.join(hosts.select("host", "n"), "host", "left").join(endings, "ending", "left").select(
        "id", "p", "n", "m", "has_text", "d", "a", F.nullif("declared", F.lit("")).alias("declared"))
    return out.mapInArrow(fuse, f"id {kind}, lang string, confidence double, text_lang string, declared string"
                          ).withColumnRenamed("id", id)


def page_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every crawled page, with letter models of the documents' languages."""
    return page_languages(spark.read.parquet(f"{folder}/pages.parquet"), spark.read.parquet(f"{folder}/documents.parquet"))
