"""URL filter: host and path rules, and for all other URLs a ratio of two letter models.

URLs that a rule decides are examples of accepted and rejected ones.  Two
variable-order Markov models learn from them: each next symbol is predicted from
up to four before it, leaning on shorter contexts where a longer one is rare
(Witten-Bell).  A URL without a rule is accepted when its log-likelihood ratio
per symbol reaches a threshold, set so that nearly all accepted examples would
pass if the models had not seen them: each example of a fifth of all is scored by
models of the others.  The models that judge learn from every example.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.letters import count_grams, log_ratio, ratio_scores, witten_bell
from growthkit.llm.words import batches

ORDER = 5
#: Steps per unit of score in which examples are counted for the threshold.
STEPS = 10_000
#: Share of the unseen accepted examples that the threshold lets pass.
KEEP = 0.99
#: Verdict, host and path of the rules for the crawl.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule (as text) that fits a host or a parent domain of it and the start of the path, and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, what).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, rules=RULES, id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: its id, ``host``, ``path``, the ``rule`` that decides (else NULL) and ``verdict``.

    NULL URLs and those without ``://`` have an empty host and path, so no rule
    fits them.  Where the rules give no examples of both kinds, the rest is
    allowed.  Repeated rows are judged as often as they occur.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"))
    host, path = host_and_path(F.col("url"))
    rows = rows.withColumns({"host": host, "path": path})
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "verdict": verdict, "text": F.concat(F.lit(" "), F.coalesce("url", F.lit("")))})

    # Classes 2 and 3 are the rejected and accepted examples that set the threshold.
    own, unseen = (F.col("verdict") == "allow").cast("int"), F.crc32("text") % 5 == 0
    examples = rows.where("verdict IS NOT NULL").select("text", F.when(unseen, own + 2).otherwise(own).alias("class"))
    counts = count_grams(examples, 4, ORDER).select(F.col("gram").cast("int"), *(F.col(f"n{c}").cast("float") for c in range(4))).toPandas()
    grams, n = counts["gram"].to_numpy(), [counts[f"n{c}"].to_numpy() for c in range(4)]

    def models(rejected: np.ndarray, accepted: np.ndarray) -> Broadcast:
        return spark.sparkContext.broadcast(log_ratio(grams, [rejected, accepted], ORDER, witten_bell, distinct=False))

    def ratios(batch: pa.RecordBatch, table: Broadcast) -> np.ndarray:
        return ratio_scores(batch.column("text"), table.value, ORDER, 1 << 20)[0]

    cut = -np.inf
    if all(x.any() for x in n):
        others = models(n[0], n[1])

        def steps(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches(batches_in, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(np.floor(ratios(batch, others) * STEPS).astype(np.int64))], names=["step"])

        scores = examples.where("class = 3").mapInArrow(steps, "step bigint").groupBy("step").count().orderBy("step").toPandas()
        below = scores["count"].cumsum()
        cut = float(scores["step"][below > (1 - KEEP) * below.iloc[-1]].iloc[0]) / STEPS
        others.destroy()
    table = models(n[0] + n[2], n[1] + n[3])

    def judged(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(batches_in, "text"):
            score = ratios(batch, table)
            own = pa.array(np.where(score >= cut, "allow", "block"), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "host", "path", "rule")),
                 pc.coalesce(batch.column("verdict"), own), pa.array(score)],
                names=["id", "host", "path", "rule", "verdict", "score"])

    kind = dict(rows.dtypes)["id"]
    out = rows.select("id", "host", "path", "rule", "verdict", "text").mapInArrow(
        judged, f"id {kind}, host string, path string, rule string, verdict string, score double")
    return out.withColumnRenamed("id", id)


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
