"""Personal data in texts: exact patterns, and further spans from weakly supervised labelers.

Emails, IP addresses, card and phone numbers follow fixed patterns and are always reported.
For everything else that may identify someone, labelers of three kinds look at candidate
spans: patterns of the span itself, a gazetteer of words that announce such data, and the
context.  They abstain or vote; expectation-maximisation estimates how reliable each one is
from its agreement with the others over all documents, and the resulting labels train the
classifier that decides on each span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.labelled import fit_linear
from voltide.llm.staging import read, slices, staged

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")

# Spans outside the fixed patterns that may hold personal data, by kind.
CANDIDATES = re.compile(
    r"""(?P<secret>\b(?:[A-Za-z_]+[ ]?[=:][ ]?)?["']?[A-Za-z0-9_\-]{20,}["']?)
    |(?P<number>\b[0-9]{2,4}(?:[ ./-][0-9]{2,5}){1,4}\b)
    |(?P<handle>(?<![\w@.])@[A-Za-z0-9_]{3,})
    |(?P<name>\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.?[ ][^\W\d_]+(?:[ ][^\W\d_]+)?)""",
    re.VERBOSE,
)
_HINT = re.compile(r"[0-9@=]|\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\b")

# Words that announce personal data.
GAZETTEER = frozenset("account address api birth born call card contact iban id key login mail name passport password phone secret ssn tel token user".split())

LABELERS = ("digits_and_letters", "few_vowels", "assigned", "announced", "quoted", "titled", "grouped_digits", "plain_word", "amount_or_version")
EXAMPLES = 50_000  # candidate spans that train the classifier, about, at most


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed patterns, leftmost and non-overlapping within a kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at  # an address begins where the run of allowed letters before its @ does
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := EMAIL.match(text, start)):
            found.append((0, start, m.end()))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def votes(text: str, start: int, end: int, kind: str) -> list[int]:
    """For each labeler 1 (personal), -1 (not) or 0 (no opinion) on a candidate span."""
    span, before = text[start:end], text[max(0, start - 24) : start].lower()
    core = re.split(r"[=:]", span)[-1].strip(" \"'")
    letters, digits = sum(map(str.isalpha, core)), sum(map(str.isdigit, core))
    said = set(re.findall(r"[a-z]+", before + " " + span.lower() if kind == "secret" else before))
    vowels = sum(core.lower().count(v) for v in "aeiou")
    return [
        (1 if letters and digits >= 4 else 0) if kind == "secret" else 0,
        (1 if vowels * 4 < len(core) else -1) if kind == "secret" and letters else 0,
        1 if kind == "secret" and core != span.strip(" \"'") else 0,
        1 if said & GAZETTEER else -1 if kind == "number" else 0,
        1 if kind == "secret" and span[-1:] in "\"'" else 0,
        1 if kind in ("name", "handle") else 0,
        (1 if digits >= 8 else -1) if kind == "number" else 0,
        -1 if kind == "secret" and not digits else 0,
        -1 if re.search(r"(version|[$€£]|v)\s*$", before) else 0,
    ]


def text_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, list[int]]]]:
    """``kind, start, end`` of the fixed patterns, and the same of each other candidate with its labelers' votes."""
    if not text or not _HINT.search(text) and not re.search(r"[A-Za-z0-9_\-]{20}", text):
        return [], []
    own = fixed_spans(text)
    taken = sorted((a, b) for _, a, b in own)
    starts = np.array([a for a, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([b for _, b in taken], np.int64)) if taken else starts
    found = []
    for m in CANDIDATES.finditer(text):
        a, b = m.span()
        if not (n := int(np.searchsorted(starts, b))) or ends[n - 1] <= a:
            found.append((m.lastgroup, a, b, votes(text, a, b, m.lastgroup)))
    return [(KINDS[k], a, b) for k, a, b in own], found


def find_spans(docs: DataFrame) -> DataFrame:
    """Per document: ``fixed`` spans and further ``candidates`` with their labelers' votes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.list_(pa.int64()))])
        for batch in slices(batches, "text"):
            fixed, more = [], []
            for text in batch.column("text").to_pylist():
                own, found = text_spans(text)
                fixed.append([{"kind": k, "start": a, "end": b, "votes": None} for k, a, b in own])
                more.append([{"kind": k, "start": a, "end": b, "votes": v} for k, a, b, v in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fixed, pa.list_(span)), pa.array(more, pa.list_(span))], ["doc_id", "fixed", "candidates"])

    kind, span = docs.schema["doc_id"].dataType.simpleString(), "array<struct<kind string, start long, end long, votes array<long>>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fixed {span}, candidates {span}")


def reliabilities(patterns: np.ndarray, seen: np.ndarray, passes: int = 50) -> np.ndarray:
    """Probability that the spans behind each pattern of votes are personal data.

    Dawid and Skene's model: labelers err independently, each with its own two rates, which
    start from a majority vote.  Abstaining says nothing.
    """
    truth = 1 / (1 + np.exp(-1.5 * patterns.sum(1)))
    for _ in range(passes):
        log = np.zeros((len(patterns), 2))
        for label, mass in enumerate((seen * (1 - truth), seen * truth)):
            prior = (1 if label else -1) * 2.0  # labelers are trusted to be right more often than not
            yes, no = ((mass[:, None] * (patterns == v)).sum(0) for v in (1, -1))
            rate = (yes + np.exp(prior)) / (yes + no + np.exp(prior) + np.exp(-prior))
            log[:, label] = np.log((mass.sum() + 1) / (seen.sum() + 2)) + np.where(patterns == 1, np.log(rate), np.where(patterns == -1, np.log1p(-rate), 0)).sum(1)
        truth = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))
    return truth


def learn_weights(found: DataFrame) -> list[float] | None:
    """The classifier's weight for each labeler's yes, then for each one's no, and the constant.

    ``found`` is the result of ``find_spans``; without any candidate there is nothing to learn.
    """
    spans = found.select(F.explode("candidates").alias("s")).select("s.votes")
    patterns = spans.groupBy("votes").count().orderBy("votes").collect()  # at most 3**9, in practice a few dozen
    if not patterns:
        return None
    table, seen = np.array([r["votes"] for r in patterns], np.int64), np.array([r["count"] for r in patterns], float)
    truth = reliabilities(table, seen)
    copies = np.maximum(1, np.round(seen * min(1.0, EXAMPLES / seen.sum()))).astype(int)
    return fit_linear(np.repeat(np.column_stack([table == 1, table == -1]), copies, axis=0), np.repeat(truth, copies)).tolist()


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``fixed`` and ``added`` spans.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive).  ``fixed`` holds
    every match of the fixed patterns, ``added`` the other spans that the classifier accepts;
    these never overlap a fixed one.  Null and empty texts have none.  Repeated rows stay
    repeated; other columns are ignored.
    """
    found, n = staged(find_spans(docs), "spans"), len(LABELERS)
    weights = learn_weights(found)
    value = lambda s: sum((F.when(s["votes"][i] == 1, weights[i]).when(s["votes"][i] == -1, weights[n + i]).otherwise(0.0) for i in range(n)), F.lit(weights[-1]))
    bare = lambda column: F.transform(column, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    added = F.filter("candidates", lambda s: value(s) > 0) if weights else F.col("candidates")
    return found.select("doc_id", bare(F.col("fixed")).alias("fixed"), bare(added).alias("added"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Overlapping spans become one mark, named after the first.  ``n_chars`` follows the new
    text where the table has it.  Texts are searched once to train the classifier and once to
    be masked, so that neither they nor their spans are stored or shuffled in between.
    """
    weights, n = learn_weights(find_spans(docs.select(F.lit(0).alias("doc_id"), "text"))), len(LABELERS)

    def accepted(votes: list[int]) -> bool:
        value = weights[-1]
        for i, vote in enumerate(votes):
            value += weights[i] if vote == 1 else weights[n + i] if vote == -1 else 0.0
        return value > 0

    def masked(text: str | None) -> str | None:
        fixed, more = text_spans(text)
        out, at = [], 0
        for start, end, kind in sorted([(a, b, k) for k, a, b in fixed] + [(a, b, k) for k, a, b, v in more if accepted(v)]):
            if start >= at:
                out += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pa.array(map(masked, batch.column("text").to_pylist()), pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    found = docs.mapInArrow(mask, docs.schema)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and digests of the personal data in each document, to audit what a corpus holds."""
    found = personal_data(read(spark, root, "documents"))
    rank = lambda s: F.coalesce(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit(0))
    line = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(F.when(rank(s) > 0, rank(s)).otherwise(9).alias("rank"), F.when(rank(s) > 0, F.lit("")).otherwise(s["kind"]).alias("name"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(line(F.col("fixed")).cast("binary"), 256).alias("base_sha256"), line(F.concat("fixed", "added")).alias("spans"))
