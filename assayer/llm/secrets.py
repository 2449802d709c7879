"""Find secrets in documents: by patterns, and by a network that learned from their finds.

One scan of the texts lists what the patterns find, and every other string that
could be a secret, with its surroundings.  Findings and other candidates, up to a
fixed number of each, train a character network.  It then judges every candidate
that the patterns did not find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.blocks import text_slices
from assayer.llm.character_network import CharacterNetwork
from assayer.session import scratch_path

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_DIGIT = re.compile(r"[0-9]")

MOST_EXAMPLES = 4000  # findings, and as many other candidates, that train the network
LEAST_EXAMPLES = 20
CONTEXT, STEP = 24, 48  # characters around a candidate, and of it in one window
_WINDOW = STEP + 2 * CONTEXT

_SPAN = "struct<kind:int,start:int,end:int>"
_SCANNED = f"doc_id long, found array<{_SPAN}>, others array<struct<start:int,end:int,windows:binary>>, examples array<binary>"


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of finds of each pattern, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda span: span["kind"] != KINDS[3])), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Every document with its spans: kind, start and end, in characters.

    Kinds are assign (a value given to a name such as password), access (access
    key ids), hex (long hexadecimal numbers) and learned (other strings that the
    network takes for secrets).  Spans are sorted by start, then kind.  A null
    text is empty.  Each row counts for itself, whatever its id.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "secret-scan")
    (documents.select("doc_id", "text")
     .mapInArrow(_scan, _SCANNED).write.parquet(path))
    scanned = spark.read.parquet(path)
    network = _train(scanned)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _judge(batch, network)

    return scanned.select("doc_id", "found", "others").mapInArrow(
        judge, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find: number of the kind, start and end, sorted by start."""
    spans = [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    spans += [(2, *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[1], span[0]))


def _windows(text: str, start: int, end: int) -> bytes:
    """The candidate with its surroundings, in windows that together cover it."""
    parts = []
    for i in range(start, end, STEP):
        before = text[max(0, i - CONTEXT):i].rjust(CONTEXT)
        parts.append((before + text[i:i + STEP + CONTEXT]).ljust(_WINDOW).encode("latin-1", "replace"))
    return b"".join(parts)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found_type = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32()}))
    other_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "windows": pa.binary()}))
    for batch in text_slices(batches):
        found, others, examples = [], [], []
        for text in batch["text"].to_pylist():
            text = text or ""
            spans = base_spans(text)
            found.append([dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans])
            examples.append([_windows(text, start, end)[:_WINDOW] for _, start, end in spans])
            others.append([
                {"start": m.start(), "end": m.end(), "windows": _windows(text, *m.span())}
                for m in _CANDIDATE.finditer(text)
                if _DIGIT.search(m[0]) and all(m.end() <= a or b <= m.start() for _, a, b in spans)])
        yield pa.record_batch({"doc_id": batch["doc_id"], "found": pa.array(found, found_type),
                               "others": pa.array(others, other_type), "examples": pa.array(examples, pa.list_(pa.binary()))})


def _train(scanned: DataFrame) -> CharacterNetwork | None:
    """A network that tells findings from other candidates; none without enough of both."""
    def some(windows: str) -> list[bytes]:
        rows = scanned.select(F.explode(windows).alias("window")).select("window")
        return [bytes(row.window)[:_WINDOW] for row in rows.orderBy(F.xxhash64("window"), "window").limit(MOST_EXAMPLES).collect()]

    positive, negative = some("examples"), some("others.windows")
    if min(len(positive), len(negative)) < LEAST_EXAMPLES:
        return None
    codes = np.frombuffer(b"".join(positive + negative), np.uint8).reshape(-1, _WINDOW)
    return CharacterNetwork().fit(codes, np.arange(len(codes)) < len(positive))


def _judge(batch: pa.RecordBatch, network: CharacterNetwork | None) -> pa.RecordBatch:
    found, others = batch["found"].to_pylist(), batch["others"].to_pylist()
    windows = [other["windows"] for row in others for other in row]
    codes = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, _WINDOW)
    if network is None or not len(codes):
        secret = iter([False] * len(windows))
    else:
        first = np.append(0, np.cumsum([len(w) // _WINDOW for w in windows]))[:-1]
        secret = iter(np.maximum.reduceat(network.probability(codes), first) >= network.threshold)
    spans = []
    for own, rest in zip(found, others, strict=True):
        learned = [(other["start"], 3, other["end"]) for other in rest if next(secret)]
        every = sorted([(span["start"], span["kind"], span["end"]) for span in own] + learned)
        spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in every])
    return pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(
        spans, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))})
