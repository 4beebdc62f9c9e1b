"""Secret scan: patterns for known forms, and a character network for all other candidates.

A network judges every other long string, and what is left of a string around a
pattern's finding, together with its surroundings.  It learns from labelled
findings: values that the ``assign`` and ``access`` patterns find are secrets;
plain numbers, long words, words joined by marks and rulers are not.  All
different findings of all documents count.  They are dealt to packs; in each round
every pack trains a copy of the network, and the copies are averaged.  The scores
are calibrated on examples that the network has not seen, and the threshold is the
highest one that keeps nearly all secrets among them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.scratch import Scratch
from growthkit.llm.secret_network import BEFORE, LENGTH, Network, view, windows
from growthkit.llm.words import batches, text_bytes

#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]{16,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Characters that a candidate has at least.
LEAST = 16
#: Strings that are no secrets: long words, and words joined by marks.
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z]{12})(?:[A-Z]?[a-z]{2,}(?:[A-Z][a-z]{2,})*|[A-Z]+)(?![A-Za-z0-9+/_=-])")
MARKED = re.compile(r"[A-Za-z+/_=-]+")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Examples in a pack, about, and how many it goes through in all rounds together, at least (in at most 12 rounds).
PACK, LESSONS = 40_000, 60_000
#: Steps per unit in which the scores of unseen examples are counted.
STEPS = 100
#: Views that are judged at once.
VIEWS = 4096
#: Share of unseen secrets that the threshold must keep.
RECALL = 0.98

_STRING = np.zeros(256, bool)
_STRING[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (index) and end of what the patterns find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long strings, or long parts of them, that no pattern has found."""
    out, k, at = [], 0, 0
    for m in LONG.finditer(text):
        at = max(at, m.start())
        while k < len(base) and base[k][0] < m.end():
            if base[k][0] - at >= LEAST:
                out.append((at, base[k][0]))
            k, at = k + 1, max(at, base[k][2])
        if m.end() - at >= LEAST:
            out.append((at, m.end()))
    return out


def _worth_a_look(column: pa.Array) -> np.ndarray:
    """Texts with a string of 16 or more characters; only these can hold anything but assignments."""
    raw, offsets = text_bytes(column)
    inside, border = _STRING[raw], np.zeros(len(raw) + 1, bool)
    border[offsets] = True  # a string ends with its text
    around = np.concatenate(([False], inside, [False]))
    starts = np.flatnonzero(inside & (border[:-1] | ~around[:-2]))
    ends = np.flatnonzero(inside & (border[1:] | ~around[2:])) + 1
    out = np.zeros(len(column), bool)
    out[np.searchsorted(offsets, starts[ends - starts >= 16], side="right") - 1] = True
    return out


def _looks(batch: pa.RecordBatch) -> Iterator[tuple[str, list, list]]:
    """Each text with its base findings and candidates."""
    for text, long in zip(batch.column("text").to_pylist(), _worth_a_look(batch.column("text"))):
        low = text.lower()
        if long or any(k in low for k in KEYWORDS):
            base = base_findings(text)
            yield text, base, candidates(text, base) if long else []
        else:
            yield text, [], []


def _labelled(text: str, base: list, more: list) -> Iterator[tuple[int, int, int]]:
    """Start, end and label: found values are secrets, numbers, long words and strings of words and marks are not."""
    for start, kind, end in base:
        if kind == 0:
            start = ASSIGN.match(text, start).start(2)
        if kind < 2 or text[start:end].isdigit():
            yield start, end, int(kind < 2)
    for found in WORD.finditer(text):
        if not any(a < found.end() and found.start() < b for a, _, b in base):
            yield *found.span(), 0
    for a, b in more:
        if MARKED.fullmatch(text, a, b) and not text[a:b].isalpha():
            yield a, b, 0


def _examples(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled views, each once per piece of text."""
    for batch in batches(rows, "text"):
        found = {(view(text, a, b).astype(np.int8).tobytes(), label)
                 for text, base, more in _looks(batch) for a, b, label in _labelled(text, base, more)}
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.binary()), pa.array([y for _, y in found], pa.int32())],
                                         names=["view", "label"])


def _lesson(pack: pa.Table, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Views and labels of a pack, its secrets repeated up to a quarter of all.

    Half of the secrets get other surroundings, so that the value itself counts.
    """
    pack, r = pack.sort_by([("view", "ascending"), ("label", "ascending")]), np.random.default_rng(seed)
    x = np.frombuffer(b"".join(pack.column("view").to_pylist()), np.int8).reshape(-1, LENGTH).astype(np.int64)
    y = pack.column("label").to_numpy().astype(np.float64)
    ones, others = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if len(ones) and len(others):
        more = np.resize(ones, max(len(ones), len(others) // 3))
        x, y = x[np.concatenate((others, more))], np.repeat([0.0, 1.0], [len(others), len(more)])
        swap = len(others) + np.flatnonzero(r.random(len(more)) < 0.5)
        x[swap, :BEFORE] = x[r.integers(0, len(others), len(swap)), :BEFORE]
    return x, y


class Detector(NamedTuple):
    """A trained network, the score from which a string counts as a secret, and how that does on further unseen examples."""

    network: Network
    threshold: float
    recall: float
    precision: float


def _settle(network: Network, logit: np.ndarray, y: np.ndarray, n: np.ndarray, tune: np.ndarray) -> Detector:
    """Calibrate and choose the threshold on the ``tune`` rows, measure on the rest (NaN if it has no secret).

    ``n`` unseen examples have the label ``y`` and the score ``logit``.
    """
    known, threshold = tune & (y == 1), 0.0
    if known.any() and (tune & (y == 0)).any():
        scale, shift = network.calibrate(logit[tune], y[tune], n[tune])
        logit = scale * logit + shift
        order = np.argsort(logit[known])
        lost = np.cumsum(n[known][order])
        threshold = logit[known][order][np.searchsorted(lost, (1 - RECALL) * lost[-1], side="right")]
    found = ~tune & (logit >= threshold)
    hits = float(n[found] @ y[found])
    return Detector(network, float(1 / (1 + np.exp(-threshold))),
                    *(hits / k if k else float("nan") for k in (n[~tune] @ y[~tune], n[found].sum())))


def fit_detector(x: np.ndarray, y: np.ndarray, seed: int = 0) -> Detector:
    """A detector from examples in memory: learns from 65 %, calibrates and chooses the threshold on 25 %, measures on the rest."""
    part = np.random.default_rng(seed).random(len(y))
    network, unseen = Network().fit(x[part >= 0.35], y[part >= 0.35]), part < 0.35
    return _settle(network, network.logits(x[unseen]), y[unseen], np.ones(unseen.sum()), part[unseen] < 0.25)


def train(documents: DataFrame, text: str = "text") -> Detector | None:
    """A detector from all findings in all documents, split as in :func:`fit_detector`; None without examples of both labels."""
    docs = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    scratch = Scratch(documents.sparkSession, "secrets")
    found = docs.mapInArrow(_examples, "view binary, label int").distinct().withColumn("h", F.xxhash64("view"))
    found = scratch.keep(found.withColumn("part", F.expr("pmod(shiftright(h, 32), 20)")), "examples")
    others, ones = (found.where(F.col("label") == k).count() for k in (0, 1))
    if min(others, ones) < 8:
        scratch.drop("examples")
        return None

    # Where secrets are rare, each is dealt to several packs.
    packs = -(-(others + ones) // PACK)
    times = min(packs, -(-others // (3 * ones)))
    deal = F.explode(F.when(F.col("label") == 1, F.sequence(F.lit(0), F.lit(times - 1))).otherwise(F.array(F.lit(0))))
    dealt = found.withColumn("turn", deal).withColumn("pack", F.expr(f"pmod(h + turn, {packs})"))
    rounds = min(12, max(2, -(-LESSONS * packs // (others + ones))))
    network = Network()
    for turn in range(rounds if packs > 1 else 1):
        def learn(pack: pa.Table) -> pa.Table:
            own = Network()
            own.weights = [w.copy() for w in network.weights]
            own.fit(*_lesson(pack, turn), rounds=1 if packs > 1 else rounds, seed=turn)
            flat = np.concatenate([w.ravel() for w in own.weights]).astype(np.float32)
            return pa.table({"pack": pack.column("pack")[:1], "n": [pack.num_rows], "weights": [flat.tobytes()]})

        copies = dealt.where("part >= 7").groupBy("pack").applyInArrow(learn, "pack bigint, n bigint, weights binary").toPandas()
        copies = copies.sort_values("pack")
        mean = np.average([np.frombuffer(w, np.float32) for w in copies["weights"]], axis=0, weights=copies["n"])
        ends = np.cumsum([w.size for w in network.weights])[:-1]
        network.weights = [new.reshape(old.shape) for new, old in zip(np.split(mean, ends), network.weights)]

    def score(pack: pa.Table) -> pa.Table:
        x, y = _lesson(pack, 0)
        return pa.table({"step": np.floor(network.logits(x) * STEPS).astype(np.int64), "label": y})

    unseen = [dealt.where(rows).groupBy("pack").applyInArrow(score, "step bigint, label double")
                   .groupBy("step", "label").count().withColumn("tune", F.lit(tune))
              for rows, tune in (("part < 5", True), ("part IN (5, 6)", False))]
    unseen = unseen[0].unionAll(unseen[1]).orderBy("tune", "step", "label").toPandas()
    scratch.drop("examples")
    return _settle(network, unseen["step"].to_numpy() / STEPS, *(unseen[c].to_numpy(np.float64) for c in ("label", "count")),
                   unseen["tune"].to_numpy(bool))


def _spans(model, batch: pa.RecordBatch) -> Iterator[tuple[str, list, list]]:
    """Each text with its base findings and all findings."""
    rows = list(_looks(batch))
    places = [(i, a, b) for i, (_, _, more) in enumerate(rows) for a, b in more] if model else []
    added = [[] for _ in rows]
    if places:
        score, views = np.zeros(len(places)), ((k, at) for k, (_, a, b) in enumerate(places) for at in windows(a, b))
        while some := list(islice(views, VIEWS)):
            p = model.network.predict(np.stack([view(rows[places[k][0]][0], *places[k][1:], at) for k, at in some]))
            np.maximum.at(score, [k for k, _ in some], p)  # a long string is judged by its most suspicious part
        for (i, a, b), p in zip(places, score):
            if p >= model.threshold:
                added[i].append((a, 3, b))
    for (text, base, _), more in zip(rows, added):
        yield text, base, sorted(base + more)


def _listed(spans: list) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_secrets(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in every document: the id, counts by pattern, ``base_sha256`` and ``spans``.

    ``spans`` lists all findings as ``kind:start:end`` (characters, end excluded) by
    start; ``base_sha256`` is the hash of that list without the network's own.
    NULL and empty texts have none.  Repeated rows are scanned as often as they
    occur; other columns are ignored.
    """
    model = train(documents, text)
    kind = documents.schema[id].dataType.simpleString()

    def scan(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            found = [(base, every) for _, base, every in _spans(model, batch)]
            counts = [[sum(x[1] == k for x in base) for base, _ in found] for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found]),
                 pa.array([_listed(every) for _, every in found])],
                names=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    docs = documents.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return docs.mapInArrow(scan, f"id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
                                 "spans string").withColumnRenamed("id", id)


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every finding (overlapping ones together) replaced by ``mark``; all rows and columns stay, and NULL texts stay NULL."""
    model = train(documents, text)

    def clean(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, text):
            column, out = batch.schema.get_field_index(text), []
            plain = batch.column(column)
            for body, _, spans in _spans(model, pa.RecordBatch.from_arrays([plain.fill_null("")], ["text"])):
                parts, at = [], 0
                for a, _, b in spans:
                    if a >= at:
                        parts += [body[at:a], mark]
                    at = max(at, b)
                out.append("".join(parts) + body[at:] if spans else body)
            fresh = pa.array([None if gone else x for x, gone in zip(out, plain.is_null().to_pylist())], pa.string())
            yield batch.set_column(column, text, fresh)

    return documents.mapInArrow(clean, documents.schema)


def find_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
