"""Find credentials in texts: fixed patterns, and a small character network for the rest.

The patterns find assignments to names like ``password``, access key ids and long
hexadecimal strings.  Every other string that looks like a key is a candidate:
a convolutional network reads its characters and those around it, and decides
by what it learned from all labelled findings of the same corpus.  The network is
trained and runs in numpy inside the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from copy import deepcopy
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.shared_model import SharedModel
from rillflow.llm.text_arrays import map_batches, text_slices, with_fields
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

#: Patterns of the fixed kinds, in the order in which results list them.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ["assign", "access", "hex", "model"]
MIN_ASSIGNED = 6

CONTEXT, STEP = 16, 48
WIDTH = STEP + 2 * CONTEXT
EMBEDDING, FILTERS, SPAN = 8, 24, 5
MIN_RECALL = 0.98
#: Credentials, and harmless strings, that one copy of the network learns from before all copies are averaged.
TRAINING_WINDOWS = 500
ROUNDS = 4
#: Thresholds are multiples of one part in so many.
SCORE_LEVELS = 10_000
SCORED_AT_ONCE = 500
WINDOWS_AT_ONCE = 10_000

FINDINGS = "array<struct<kind:string,start:int,end:int,score:double>>"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and kind; positions count characters."""
    spans = [Span(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text)
                  if m.end() - m.start(2) >= MIN_ASSIGNED]
    return sorted(spans)


def other_candidates(text: str, known: list[Span]) -> list[Span]:
    """Key-like strings with a digit that no known span touches."""
    found, at = [], 0
    ends = np.maximum.accumulate([s.end for s in known]) if known else []
    for match in KEY_LIKE.finditer(text):
        while at < len(known) and ends[at] <= match.start():
            at += 1
        touched = at < len(known) and known[at].start < match.end()
        if not touched and any(c in match[0] for c in "0123456789"):
            found.append(Span(match.start(), 3, match.end()))
    return found


def windows(text: str, start: int, end: int) -> Iterator[np.ndarray]:
    """The whole candidate in windows of fixed width, each with the characters around it.

    ASCII characters stand for themselves, all others for 127, and 0 fills up
    windows at the ends of the text.
    """
    for at in range(start, end, STEP):
        part = text[max(0, at - CONTEXT):min(at + STEP, end) + CONTEXT]
        codes = np.zeros(WIDTH, np.uint8)
        shift = max(0, CONTEXT - at)
        own = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        codes[shift:shift + len(own)] = np.minimum(own, 127)
        yield codes


class CharacterNetwork:
    """Embedding, one convolution with maximum pooling, and a logistic output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.parameters = [random.normal(0, s, shape).astype(np.float32) for s, shape in (
            (0.5, (128, EMBEDDING)), (0.2, (SPAN * EMBEDDING, FILTERS)), (0.0, (FILTERS,)),
            (0.2, (FILTERS,)), (0.0, (1,)))]
        self.threshold = float("inf")

    def load(self, values: np.ndarray) -> None:
        """Take over all parameters, given one after the other."""
        ends = np.cumsum([p.size for p in self.parameters])
        parts = np.split(values.astype(np.float32), ends[:-1])
        self.parameters = [part.reshape(p.shape) for part, p in zip(parts, self.parameters)]

    def forward(self, codes: np.ndarray):
        embedding, kernel, shift, weights, bias = self.parameters
        inputs = embedding[codes]
        unfolded = np.concatenate([inputs[:, k:WIDTH - SPAN + 1 + k] for k in range(SPAN)], axis=2)
        hidden = unfolded @ kernel + shift
        at = hidden.argmax(1)
        pooled = np.maximum(np.take_along_axis(hidden, at[:, None], 1)[:, 0], 0)
        return unfolded, at, pooled, pooled @ weights + bias[0]

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Chance that each window holds a credential."""
        parts = [self.forward(codes[i:i + SCORED_AT_ONCE])[3] for i in range(0, len(codes), SCORED_AT_ONCE)]
        logits = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, kernel, _, weights, _ = self.parameters
        unfolded, at, pooled, logits = self.forward(codes)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels).astype(np.float32) / len(codes)
        back = error[:, None] * weights * (pooled > 0)
        chosen = np.take_along_axis(unfolded, at[:, :, None], 1)
        inputs = (back[:, :, None] * kernel.T).reshape(len(codes), FILTERS, SPAN, EMBEDDING)
        letters = np.take_along_axis(codes.astype(np.int64)[:, None], at[:, :, None] + np.arange(SPAN), 2)
        cells = letters[..., None] * EMBEDDING + np.arange(EMBEDDING)
        embedding = np.bincount(cells.ravel(), inputs.ravel(), 128 * EMBEDDING).reshape(128, EMBEDDING)
        return [embedding.astype(np.float32), np.einsum("nfi,nf->if", chosen, back), back.sum(0), error @ pooled,
                error.sum(keepdims=True)]

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 3, rate: float = 0.01) -> None:
        """Adam steps over shuffled batches."""
        random = np.random.default_rng(1)
        first = [np.zeros_like(p) for p in self.parameters]
        second = [np.zeros_like(p) for p in self.parameters]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(codes)), max(1, len(codes) // 64)):
                step += 1
                for p, g, m, v in zip(self.parameters, self.gradients(codes[rows], labels[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def without_context(codes: np.ndarray) -> np.ndarray:
    """The same windows with the characters around the candidate blanked out."""
    bare = codes.copy()
    bare[:, :CONTEXT] = ord(" ")
    return bare


def window_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WIDTH)


def labelled_windows(docs: DataFrame) -> DataFrame:
    """(codes, credential) of every window of every key-like string; equal ones count once.

    Strings that a fixed pattern finds are credentials, all others harmless.
    """
    def labelled(text: str) -> Iterator[tuple[bytes, bool]]:
        known = pattern_spans(text)
        spans = [(*m.span(), True) for s in known for m in KEY_LIKE.finditer(text, s.start, s.end)]
        spans += [(s.start, s.end, False) for s in other_candidates(text, known)]
        for start, end, credential in spans:
            for window in windows(text, start, end):
                yield window.tobytes(), credential

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = (window for text in part.column("text").to_pylist() for window in labelled(text or ""))
            while some := list(islice(found, WINDOWS_AT_ONCE)):
                codes, credential = zip(*some)
                yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(credential, pa.bool_())],
                                                 ["codes", "credential"])

    return map_batches(docs.select("text"), pick, "codes binary, credential boolean").distinct()


def training_parts(found: DataFrame) -> DataFrame:
    """Adds ``part``, and deals all windows into parts with about ``TRAINING_WINDOWS`` of each kind.

    Every window is in at least one part.  Those of the rarer kind are in several,
    so that each part shows what tells credentials from harmless strings.
    """
    counts = {r["credential"]: r["count"] for r in found.groupBy("credential").count().collect()}
    parts = max(1, -(-max(counts.values(), default=0) // TRAINING_WINDOWS))
    times = {kind: min(parts, parts * TRAINING_WINDOWS // max(1, counts.get(kind, 0))) for kind in (True, False)}
    shift = F.explode(F.sequence(F.lit(0), F.when(F.col("credential"), times[True]).otherwise(times[False]) - 1))
    first = F.pmod(F.xxhash64("codes", F.lit("part")), F.lit(parts))
    dealt = found.withColumn("shift", shift).select(
        "codes", "credential", F.pmod(first + F.col("shift"), F.lit(parts)).alias("part"))
    # A fixed number of tasks: parts are small, but learning from each takes seconds.
    return dealt.repartition(min(parts, int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "part")


def fit_part(part: pa.Table, network: CharacterNetwork) -> pa.Table:
    """(place, value) of the network's parameters after it has learned from one part.

    Values are rounded so that sums of them don't depend on their order.
    """
    part = part.sort_by([("codes", "ascending"), ("credential", "ascending")])
    codes, labels = window_matrix(part["codes"]), part["credential"].to_numpy().astype(np.float32)
    network = deepcopy(network)
    network.fit(np.concatenate([codes, without_context(codes)]), np.tile(labels, 2))
    values = np.concatenate([p.ravel() for p in network.parameters]).astype(np.float64)
    return pa.table({"place": np.arange(len(values), dtype=np.int32), "value": np.round(values * 2 ** 24) / 2 ** 24})


def averaged_parameters(parts: DataFrame, network: CharacterNetwork) -> np.ndarray:
    """Means over all parts of what the network's parameters are after learning from each."""
    shared = SharedModel(parts.sparkSession.sparkContext, network)
    fitted = parts.groupBy("part").applyInArrow(lambda part: fit_part(part, shared.value), "place int, value double")
    return fitted.groupBy("place").agg(F.avg("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()


def recall_threshold(credentials: DataFrame, network: CharacterNetwork) -> float:
    """The highest threshold that still finds ``MIN_RECALL`` of the credentials, and at least 0.5.

    It is 0.5 if they are too few to tell that share, as the lowest of a few scores
    would miss many other credentials.
    """
    shared = SharedModel(credentials.sparkSession.sparkContext, network)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            scores = shared.value.scores(without_context(window_matrix(part.column("codes"))))
            yield pa.RecordBatch.from_arrays([pa.array((scores * SCORE_LEVELS).astype(np.int32))], ["level"])

    levels = map_batches(credentials.select("codes"), score, "level int").groupBy("level").count().toPandas()
    levels = levels.sort_values("level")
    missed = int((1 - MIN_RECALL) * levels["count"].sum())
    if not missed:
        return 0.5
    at = np.searchsorted(levels["count"].cumsum(), missed, "right")
    return max(0.5, float(levels["level"].iloc[at]) / SCORE_LEVELS)


def learn_secrets(docs: DataFrame) -> CharacterNetwork:
    """Fit the network on the key-like strings of all documents.

    Four fifths of them train it, and all credentials among the rest set its
    threshold.  In each round copies of the network learn from one part each, and
    their parameters are averaged, so the corpus may have any size.  Each string
    is also shown without what stands before it, so that a key counts wherever it
    appears.  Without labelled credentials the network finds nothing.
    """
    network, found = CharacterNetwork(), cut_lineage(labelled_windows(docs))
    held = F.pmod(F.xxhash64("codes"), F.lit(5)) == 0
    shown, credentials = found.where(~held), found.where(held & F.col("credential"))
    if shown.where("credential").isEmpty() or credentials.isEmpty():
        return network
    parts = training_parts(shown)
    for _ in range(ROUNDS):
        network.load(averaged_parameters(parts, network))
    network.threshold = recall_threshold(credentials, network)
    return network


def find_batches(batches: Iterable[pa.RecordBatch], network: CharacterNetwork) -> Iterator[pa.RecordBatch]:
    """Adds ``findings`` to each row."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("score", pa.float64())]))
    for part in text_slices(batches, "text"):
        texts = [t or "" for t in part.column("text").to_pylist()]
        found = [[(s, 1.0) for s in pattern_spans(t)] for t in texts]
        others = [(i, s) for i, t in enumerate(texts) for s in other_candidates(t, [f[0] for f in found[i]])]
        codes, owner = [], []
        for k, (i, span) in enumerate(others):
            for window in windows(texts[i], span.start, span.end):
                codes.append(window)
                owner.append(k)
        best = np.zeros(len(others))
        if codes:
            np.maximum.at(best, owner, network.scores(np.array(codes)))
        for (i, span), score in zip(others, best):
            if score >= network.threshold:
                found[i].append((span, float(score)))
        rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "score": score}
                 for s, score in sorted(own)] for own in found]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, kind)], [*part.schema.names, "findings"])


def mask_batches(batches: Iterable[pa.RecordBatch], mask: str) -> Iterator[pa.RecordBatch]:
    """Replaces each finding in ``text`` by ``mask``; findings that overlap are replaced as one."""
    for part in batches:
        texts = []
        for text, findings in zip(part.column("text").to_pylist(), part.column("findings").to_pylist()):
            parts, at = [], 0
            for finding in findings:
                if finding["start"] >= at:
                    parts += [text[at:finding["start"]], mask]
                at = max(at, finding["end"])
            texts.append(text if not parts else "".join(parts) + text[at:])
        yield pa.RecordBatch.from_pydict(dict(zip(part.schema.names, part.columns)) | {"text": pa.array(texts, pa.string())})


def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """Adds ``findings``: kind, start, end (exclusive, in characters) and score of each credential.

    Findings are sorted by start, then by kind as in ``KINDS``; those of the
    fixed patterns score 1.  All other columns stay, an earlier ``findings`` is
    replaced, and null or empty texts have none.
    """
    shared, docs = SharedModel(docs.sparkSession.sparkContext, network), docs.drop("findings")
    return map_batches(docs, lambda batches: find_batches(batches, shared.value), with_fields(docs, f"findings {FINDINGS}"))


def mask_secrets(docs: DataFrame, network: CharacterNetwork, mask: str = "[SECRET]") -> DataFrame:
    """Like ``find_secrets``, with each credential in ``text`` replaced; positions are those before."""
    shared, docs = SharedModel(docs.sparkSession.sparkContext, network), docs.drop("findings")
    return map_batches(docs, lambda batches: mask_batches(find_batches(batches, shared.value), mask),
                           with_fields(docs, f"findings {FINDINGS}"))


def find_secrets_job(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts by kind, and the positions of all."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_secrets(docs))
    fixed = F.filter("findings", lambda f: f["kind"] != "model")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def counted(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS[:3]), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
