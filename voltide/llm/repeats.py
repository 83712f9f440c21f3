"""Passages that occur more than once anywhere in a corpus, found with suffix arrays.

A byte is repeated if a string of ``WIDTH`` bytes that covers it also starts somewhere else.
One suffix array over the whole corpus would need many times its size, so that the work is dealt
to shards by content:

* In every ``WIDTH`` bytes the ``ANCHOR``-byte string with the lowest hash is an anchor.  Equal
  strings have equal anchors.  An anchor that occurs once in the corpus therefore proves that the
  strings around it are unique, and only the surroundings of the others are compared.
* Equal surroundings of an anchor, as large groups of copies have them, are counted first and
  stand in a shard once.
* A shard holds the surroundings of some anchors.  Their suffixes are sorted by refining groups
  of equal prefixes, each time to twice the length (Larsson and Sadakane); the common prefixes of
  neighbours follow in text order, each at most one shorter than the one before (Kasai).
* An anchor with too many surroundings for one shard is cut over several.  They put the strings
  that they hold into sorted runs, and binary search finds those that another shard holds too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.shingles import mix
from voltide.llm.staging import discard, numbered, read, slices, staged

WIDTH = 200  # bytes of a repeated string
ANCHOR = 96  # bytes of an anchor
STARTS = WIDTH - ANCHOR + 1  # strings of WIDTH bytes around one anchor
AROUND = WIDTH + STARTS - 1  # bytes that they cover together
LOT = 1_000  # surroundings of several anchors in one suffix array, about
SHARD = 6_800  # surroundings of an anchor in one suffix array at most: two million bytes
RUN = 1_000_000  # strings compared by one task when shards are merged

_ODD = mix(np.arange(1, AROUND // 8 + 2, dtype=np.uint64)) | np.uint64(1)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; NULL is empty."""
    column = pa.compute.fill_null(column, "").cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def anchors(data: np.ndarray, at: np.ndarray, chunk: int = 60_000) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all texts that ``flat`` gives.

    Among equal lowest hashes the first counts, so that equal strings have the same anchor.
    """
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    low = np.uint64(0xFFFF)
    ends = at[1:]
    for begin in range(0, len(data) - WIDTH + 1, chunk):
        part = data[begin : begin + chunk + WIDTH - 1]
        words = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,)).astype(np.uint64)
        n = len(part) - ANCHOR + 1
        third = sum(words[8 * j : 8 * j + n + 64] * _ODD[j] for j in range(4))  # hashes of 32 bytes
        h = mix(third[:n] + third[32 : n + 32] * _ODD[4] + third[64 : n + 64] * _ODD[5])
        least, span = (h & ~low) | np.arange(n, dtype=np.uint64), 1
        while 2 * span <= STARTS:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[: n - STARTS + 1], least[STARTS - span : STARTS - span + n - STARTS + 1])
        # A string must end within its text.
        first = begin + np.arange(len(least))
        text = np.searchsorted(ends, first, side="right")
        least = (least & low).astype(np.int64)[first + WIDTH <= ends[text]]
        if len(least):
            least = least[np.append(True, least[1:] != least[:-1])]
            places.append(begin + least)
            hashes.append(h[least])
    place, h = np.concatenate(places), np.concatenate(hashes)
    new = np.append(True, place[1:] != place[:-1])[: len(place)]
    return place[new], h[new]


def surroundings(data: np.ndarray, at: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For lots of anchors: the bytes around each, zero outside its text, then from where to where
    they belong to it, and the number of the text."""
    for i in range(0, len(place), 20_000):
        p = place[i : i + 20_000]
        text = np.searchsorted(at[1:], p, side="right")
        start = p - (STARTS - 1)
        lead, stop = np.maximum(at[text] - start, 0), np.minimum(at[text + 1] - start, AROUND)
        offset = np.arange(AROUND)
        around = data[np.clip(start[:, None] + offset, 0, len(data) - 1)]
        around[(offset < lead[:, None]) | (offset >= stop[:, None])] = 0
        yield around, lead, stop, text


def signature(around: np.ndarray, lead: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each row of surroundings, and of where its text begins and ends in them."""
    words = np.ascontiguousarray(around).view("<u8")
    return mix(mix((words * _ODD[: words.shape[1]]).sum(1, dtype=np.uint64)) + (lead * 1_024 + stop).astype(np.uint64))


def signatures(data: np.ndarray, at: np.ndarray, place: np.ndarray) -> np.ndarray:
    """``signature`` of the surroundings of each anchor; those inside a text are read by words."""
    out = np.zeros(len(place), np.uint64)
    for i in range(0, len(place), 20_000):
        p = place[i : i + 20_000]
        text, start = np.searchsorted(at[1:], p, side="right"), p - (STARTS - 1)
        inner = (start >= at[text]) & (start + AROUND <= at[text + 1])
        if inner.any():
            first, total = start[inner], np.zeros(int(inner.sum()), np.uint64)
            part = data[first[0] : first[-1] + AROUND]
            words = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,)).astype(np.uint64)
            for j in range(AROUND // 8):
                total += words[first - first[0] + 8 * j] * _ODD[j]
            out[i : i + 20_000][inner] = mix(mix(total) + np.uint64(AROUND))
        if not inner.all():
            out[i : i + 20_000][~inner] = np.concatenate([signature(*x[:3]) for x in surroundings(data, at, p[~inner])])
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order.

    ``rank`` is the first place of a suffix's group of equal prefixes.  The rank of the suffix
    ``step`` bytes further on tells apart what the group has in common so far.
    """
    n, step = len(data), 4
    bits = max(1, int(n).bit_length())
    padded = np.append(data.astype(np.int64) + 1, np.zeros(step, np.int64))  # the end comes before any byte
    key = sum(padded[j : j + n] << (9 * (step - 1 - j)) for j in range(step))
    order, same = _sorted(key, np.arange(n), bits, 9 * step)
    rank, slots = np.zeros(n + 1, np.int64), np.arange(n)
    while True:
        head = np.flatnonzero(np.append(True, ~same))
        size = np.diff(np.append(head, len(slots)))
        if step == 4:
            result = order
        else:
            result[slots] = order
        rank[order] = np.repeat(slots[head], size) + 1  # 0 stands behind the end
        open_ = np.repeat(size > 1, size)
        slots, order = slots[open_], order[open_]
        if not len(slots):
            return result
        key = (rank[order] << bits) | rank[np.minimum(order + step, n)]
        order, same = _sorted(key, order, bits, 2 * bits)
        step *= 2


def _sorted(key: np.ndarray, item: np.ndarray, bits: int, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``item`` in the order of ``key``, and which of its keys equal the one before."""
    if key_bits + bits <= 63:  # numpy sorts plain numbers several times faster than indirectly
        both = (key << bits) | item
        both.sort()
        key, item = both >> bits, both & ((1 << bits) - 1)
    else:
        by = np.argsort(key, kind="stable")
        key, item = key[by], item[by]
    return item, key[1:] == key[:-1]


def common_prefixes(data: np.ndarray, order: np.ndarray, lane: int = AROUND, width: int = WIDTH) -> np.ndarray:
    """Length, up to ``width``, that each suffix of ``order`` has in common with the one before.

    In text order a length is at least the last one less one, so that few bytes are compared
    again.  Stretches of ``lane`` bytes go through the text side by side.
    """
    n = len(data)
    before, found = np.full(n, n), np.zeros(n, np.int16)
    before[order[1:]] = order[:-1]
    padded = np.append(data, np.zeros(width + 1, np.uint8))
    at = np.arange(0, n, lane)
    stop = np.minimum(at + lane, n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        end = n - np.maximum(at, other)  # neither suffix reaches beyond the end
        more = (length < np.minimum(end, width)) & (padded[at + length] == padded[np.minimum(other, n) + np.minimum(length, width)])
        found[at[~more]] = length[~more]
        length = np.where(more, length + 1, np.maximum(length - 1, 0))
        at = at + ~more
        if (at >= stop).any():
            left = at < stop
            at, stop, length = at[left], stop[left], length[left]
    return found[order]


def compare(data: np.ndarray, places: np.ndarray, counts: np.ndarray, lead: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted strings of ``WIDTH`` bytes around the anchors of one shard.

    ``data`` has a row of surroundings for each anchor, ``places`` a number for where it begins in
    the corpus.  Returns for every string its owner (row of ``data``), start in that row, place,
    number of its group of equal strings, and whether the group occurs in several places.
    """
    order = suffix_array(data.ravel())
    group = np.cumsum(common_prefixes(data.ravel(), order) < WIDTH)
    owner, start = np.divmod(order, AROUND)
    whole = (start < STARTS) & (start >= lead[owner]) & (start + WIDTH <= stop[owner])
    owner, start, group = owner[whole], start[whole], group[whole]
    place = places[owner] + start.astype(np.uint64)
    if not len(group):
        return owner, start, place, group, np.zeros(0, bool)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    several = np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)
    several |= np.maximum.reduceat(counts[owner], first) > 1
    size = np.diff(np.append(first, len(group)))
    return owner, start, place, np.repeat(np.arange(len(first)), size), np.repeat(several, size)


def stretches(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners and bounds, relative to the anchor, of what the given strings cover."""
    at = np.sort(owner * AROUND + start)
    head = np.flatnonzero(np.append(True, at[1:] != at[:-1] + 1)) if len(at) else np.zeros(0, np.int64)
    last = np.append(head[1:], len(at))[: len(head)] - 1
    return at[head] // AROUND, at[head] % AROUND - (STARTS - 1), at[last] % AROUND - (STARTS - 1) + WIDTH


_FOUND = "h long, around long, low long, high long"
_RUNS = "bucket long, strings binary, places binary, owners binary, starts binary"
_NONE = pa.array([], pa.int64())


def _shard(rows: pa.Table, buckets: int) -> pa.Table:
    """Repeated stretches around the anchors of a shard; for a cut anchor also its sorted runs."""
    rows = rows.combine_chunks()
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, AROUND)
    h, around, counts, lead, stop = (rows[c].to_numpy() for c in ("h", "around", "n", "lead", "stop"))
    owner, start, place, group, several = compare(data, rows["place"].to_numpy().view(np.uint64), counts, lead, stop)
    who, low, high = stretches(owner[several], start[several])
    found = {"h": pa.array(h[who]), "around": pa.array(around[who]), "low": pa.array(low), "high": pa.array(high)}
    names = ["bucket", "strings", "places", "owners", "starts"]
    out = pa.table(found | {c: pa.nulls(len(who), pa.int64() if c == "bucket" else pa.binary()) for c in names})
    if not rows["cut"][0].as_py():
        return out
    # Of a group that is known to be repeated, one string is enough to tell the other shards.
    keep = ~several | np.append(True, group[1:] != group[:-1])
    owner, start, place, several = owner[keep], start[keep], place[keep], several[keep]
    strings = np.zeros(len(owner), np.uint64)
    for i in range(0, len(owner), 50_000):
        part = data.ravel()[(owner[i : i + 50_000] * AROUND + start[i : i + 50_000])[:, None] + np.arange(WIDTH)]
        strings[i : i + 50_000] = mix((part.view("<u8") * _ODD[: WIDTH // 8]).sum(1, dtype=np.uint64))
    start = np.where(several, -1, start).astype(np.int16)
    by = np.lexsort((strings, strings % np.uint64(buckets)))
    ends = np.searchsorted((strings % np.uint64(buckets))[by], np.arange(buckets + 1, dtype=np.uint64))
    for b in range(buckets):
        i = by[ends[b] : ends[b + 1]]
        if len(i):
            run = [pa.array([x.tobytes()], pa.binary()) for x in (strings[i], place[i], around[owner[i]], start[i])]
            out = pa.concat_tables([out, pa.table([pa.array([int(h[0])]), *(pa.nulls(1, pa.int64()) for _ in range(3)), pa.array([b]), *run], out.column_names)])
    return out


def _merged(runs: pa.Table) -> pa.Table:
    """Strings of the sorted runs that occur in another place in another run."""
    read_ = lambda c, kind: [np.frombuffer(x, kind) for x in runs[c].to_pylist()]
    strings, places, owners, starts = read_("strings", np.uint64), read_("places", np.uint64), read_("owners", np.int64), read_("starts", np.int16)
    union = np.unique(np.concatenate(strings))
    least, most, several = np.full(len(union), ~np.uint64(0)), np.zeros(len(union), np.uint64), np.zeros(len(union), bool)
    at = [np.searchsorted(union, s) for s in strings]
    for i, place, start in zip(at, places, starts):
        least[i], most[i] = np.minimum(least[i], place), np.maximum(most[i], place)
        several[i[start < 0]] = True
    several |= least != most
    found = []
    for h, i, owner, start in zip(runs["h"].to_pylist(), at, owners, starts):
        new = several[i] & (start >= 0)
        low = start[new].astype(np.int64) - (STARTS - 1)
        found.append(pa.table([pa.array(np.full(len(low), h)), pa.array(owner[new]), pa.array(low), pa.array(low + WIDTH)], ["h", "around", "low", "high"]))
    return pa.concat_tables(found)


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``_row, low, high``: stretches of bytes of each text of ``rows`` that occur elsewhere too.

    ``rows`` has a unique number ``_row`` and a ``text``, and gives the same rows on every read.
    Stretches may overlap.  Null, empty and short texts have none.
    """
    spark = rows.sparkSession

    def find(batches):
        for batch in slices(batches, "text"):
            data, at = flat(batch.column("text"))
            place, h = anchors(data, at)
            text = np.searchsorted(at[1:], place, side="right")
            row = batch.column("_row").to_numpy()[text]
            columns = [row, place - at[text], h.view(np.int64), signatures(data, at, place).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["_row", "at", "h", "around"])

    found = staged(rows.select("_row", "text").mapInArrow(find, "_row long, at long, h long, around long"), "anchors")
    classes = staged(found.groupBy("h", "around").agg(F.count("*").alias("n"), F.min("_row").alias("_row"), F.min_by("at", "_row").alias("at")), "surroundings")
    # Surroundings that occur twice are repeated throughout; all texts of a class have the same bounds.
    copied = staged(classes.where("n > 1").select("h", "around", F.lit(1 - STARTS).cast("long").alias("low"), F.lit(WIDTH).cast("long").alias("high")), "copied")

    parts = F.ceil(F.col("kinds") / SHARD).alias("parts")
    several = classes.groupBy("h").agg(F.count("*").alias("kinds")).where("kinds > 1").select("h", "kinds", parts)
    open_ = staged(classes.join(several, "h").select("h", "around", "n", "parts", "_row", "at"), "open")
    discard(classes)
    size = open_.groupBy((F.col("parts") > 1).alias("cut")).count().collect()
    size = {r["cut"]: r["count"] for r in size}
    shards, buckets = size.get(False, 0) // LOT + 1, size.get(True, 0) * STARTS // RUN + 1
    cut = F.col("parts") > 1
    shard = F.when(cut, F.concat_ws(":", "h", F.pmod("around", "parts"))).otherwise(F.pmod(F.xxhash64("h"), F.lit(shards)).cast("string"))
    wanted = open_.groupBy("_row").agg(F.collect_list(F.struct("at", "h", "around", "n", shard.alias("shard"), cut.alias("cut"))).alias("wanted"))

    def cut_out(batches):
        for batch in slices(batches, "text"):
            data, at = flat(batch.column("text"))
            lists = batch.column("wanted")
            text, item = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten()
            field = dict(zip([f.name for f in item.type], item.flatten()))
            place = field["at"].to_numpy() + at[text]
            row, i = batch.column("_row").to_numpy(), 0
            for around, lead, stop, doc in surroundings(data, at, place):
                part = slice(i, i := i + len(lead))
                where = mix(row[doc].astype(np.uint64)) + (place[part] - at[doc]).astype(np.uint64)
                column = [*(field[c][part] for c in ("shard", "cut", "h", "around", "n")), pa.array(where.view(np.int64)), pa.array(lead), pa.array(stop), pa.array([x.tobytes() for x in around], pa.binary())]
                yield pa.RecordBatch.from_arrays(column, ["shard", "cut", "h", "around", "n", "place", "lead", "stop", "bytes"])

    texts = rows.select("_row", "text").join(wanted, "_row")
    around = texts.mapInArrow(cut_out, "shard string, cut boolean, h long, around long, n long, place long, lead long, stop long, bytes binary")
    compared = staged(around.groupBy("shard").applyInArrow(lambda t: _shard(t, buckets), f"{_FOUND}, {_RUNS}"), "compared")
    discard(open_)
    runs = compared.where("bucket is not null").select("h", *(c.split()[0] for c in _RUNS.split(", ")))
    merged = runs.groupBy("bucket").applyInArrow(_merged, _FOUND)
    spans = compared.where("bucket is null").select("h", "around", "low", "high").union(merged).union(copied)
    return found.join(spans, ["h", "around"]).select("_row", (F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with the bytes that occur nowhere else.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (removed stretches of UTF-8 bytes, apart from each
    other, in order) and ``kept`` (the other bytes put together; they may begin or end inside a
    character).  Repeated rows repeat each other.  Null texts count as empty; other columns are
    ignored.
    """
    rows = numbered(docs.select("doc_id", "text"))
    spans = repeated_spans(rows).groupBy("_row").agg(F.collect_set(F.struct("low", "high")).alias("found"))

    def cut(batches):
        for batch in slices(batches, "text"):
            out = []
            for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
                data = (text.as_py() or "").encode()
                joined: list[list[int]] = []
                for low, high in sorted((max(f["low"], 0), min(f["high"], len(data))) for f in found or []):
                    if joined and low <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], high)
                    else:
                        joined.append([low, high])
                edges = [0, *(x for span in joined for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), [{"low": a, "high": b} for a, b in joined], kept))
            n, lists, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(lists, pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()}))), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "_row", "left").select("doc_id", "text", "found").mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<low:long,high:long>>, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of the rest."""
    found = without_repeats(read(spark, root, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    width = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return found.select("doc_id", "n_bytes", width.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
