"""Removal of passages that an earlier document already holds.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id. Strings are found by a suffix sort that is built
column by column over many short segments at once: each round puts one more
symbol in front of every segment, moves the segments to their new places by
the collection's Burrows-Wheeler column, and updates the common prefixes of
neighbours. After a round, neighbours with a common prefix of ``length`` bytes
hold the same string.

The rounds needed equal the length of the longest segment, so whole documents
are not sorted. Every string of ``length`` bytes has an anchor, the ``GRAM``
bytes in it with the smallest hash. Consecutive strings with one anchor form a
segment of less than twice ``length`` bytes, and equal strings always have
equal anchors at the same place. The work is done in five steps:

1. send the anchors' hashes, a few bytes for each segment, to hash groups;
2. find the anchors of two documents or more, with the smallest such document;
3. send the text around these anchors to the group of that document, so that a
   copied passage travels in one piece;
4. cut each piece into segments and sort them column by column;
5. bring the repeated stretches back to their documents and cut them out.

Columns, orders and prefixes of a group live in arrays of the task; what passes
from step to step are the sequential shuffle files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frota.llm.tables import group_count

GRAM = 16  # bytes of an anchor
PIECE = 1 << 20  # bytes hashed at once; longer documents are hashed in overlapping pieces
PLACE_BITS = 21  # enough for a place in a piece
POPULAR = 1000  # anchors of more documents are grouped by anchor, not by first document

MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED = "grp int, block int, docs binary, anchors binary"


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive window starts that have one anchor.

    ``data`` holds texts end to end, up to ``ends``. Returns the first start,
    the last start, the anchor's place and the anchor's hash of each run;
    windows never cross the end of a text.
    """
    none = np.zeros(0, np.int64)
    n = len(data) - length + 1
    if n <= 0:
        return none, none, none, none.astype(np.uint64)
    h = data.astype(np.uint64)
    step, factor = 1, MIX
    while step < GRAM:  # hashes of 2, 4, 8 and 16 bytes
        h = h[:-step] * factor + h[step:]
        h ^= h >> np.uint64(29)
        factor = factor * factor + np.uint64(2)
        step *= 2
    h *= MIX
    h >>= np.uint64(PLACE_BITS)
    h <<= np.uint64(PLACE_BITS)
    h |= np.arange(len(h), dtype=np.uint64)  # ties go to the leftmost place
    width, step = length - GRAM + 1, 1
    while step * 2 <= width:
        h = np.minimum(h[:-step], h[step:])
        step *= 2
    if width > step:
        h = np.minimum(h[:n], h[width - step:width - step + n])
    lens = np.diff(ends, prepend=0)
    inside = np.ones(n, bool)
    for gap in range(1, length):  # the last starts of each text lack bytes
        late = ends[lens >= gap] - gap
        inside[late[late < n]] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none, none, none.astype(np.uint64)
    chosen = h[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    anchor = chosen[first]
    place = (anchor & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return starts[first], starts[last], place, (anchor >> np.uint64(PLACE_BITS)) * MIX


def pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts end to end in buffers of bounded size: (bytes, ends, text numbers, offsets in the text)."""
    parts: list[bytes] = []
    number: list[int] = []
    offset: list[int] = []
    size = 0

    def full():
        return (np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(x) for x in parts]),
                np.array(number), np.array(offset))

    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), PIECE - length + 1):
            part = text[at:at + PIECE]
            if size + len(part) > PIECE and parts:
                yield full()
                parts, number, offset, size = [], [], [], 0
            parts.append(part)
            number.append(k)
            offset.append(at)
            size += len(part)
    if parts:
        yield full()


def split_by(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(key, row numbers in their order) for each distinct key."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for rows in np.split(order, cuts) if len(keys) else []:
        yield int(keys[rows[0]]), rows


def anchor_group(anchor: np.ndarray, groups: int) -> np.ndarray:
    return ((anchor >> np.uint64(44)) % np.uint64(groups)).astype(np.int64)


def anchor_name(anchor: np.ndarray) -> np.ndarray:
    """32 bits that, within a group, tell anchors apart; a rare clash only adds work."""
    return (anchor >> np.uint64(12)).astype(np.uint32)


def stretch_runs(data: np.ndarray, ends: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs (first start, last start, anchor's place) over texts of any total size."""
    cuts = np.flatnonzero(np.diff(ends // PIECE)) + 1
    runs, begin = [], 0
    for part in np.split(ends, cuts):
        runs.append([x + begin for x in anchored_runs(data[begin:part[-1]], part - begin, length)[:3]])
        begin = part[-1]
    return [np.concatenate(x) for x in zip(*runs)]


def repeated_stretches(data: np.ndarray, ends: np.ndarray, doc_ids: np.ndarray, length: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """First and last starts of windows that a text with a smaller id also holds.

    The column-wise suffix sort: row r of ``table`` is a segment, aligned so
    that its anchor begins in column ``left``.
    """
    first, last, place = stretch_runs(data, ends, length)
    if not len(first):
        return first, last
    left = length - GRAM
    width = left + length
    owner = doc_ids[np.searchsorted(ends, first, side="right")]
    padded = np.concatenate([np.zeros(left, np.uint8), data, np.zeros(length, np.uint8)])
    table = np.lib.stride_tricks.sliding_window_view(padded, width)[place]
    order = np.arange(len(first))
    prefix = np.zeros(len(first), np.uint8)  # common prefix with the row before, at most ``length``
    nobody = np.iinfo(np.int64).max
    starts: list[np.ndarray] = []
    for column in range(width - 1, -1, -1):
        symbol = table[order, column]  # the Burrows-Wheeler column of the suffixes sorted so far
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        longer = np.zeros(len(order), np.uint8)
        if len(same):
            between = np.empty(2 * len(same), np.int64)
            between[::2] = moved[same - 1] + 1
            between[1::2] = moved[same] + 1
            low = np.minimum.reduceat(np.append(prefix, np.uint8(0)), between)[::2]
            longer[same] = np.minimum(low + np.uint8(1), np.uint8(length))
        order, prefix = order[moved], longer
        if column <= left:
            start = place[order] - (left - column)
            real = (start >= first[order]) & (start <= last[order])
            head = np.flatnonzero(prefix < length)
            ids = np.where(real, owner[order], nobody)
            least = np.repeat(np.minimum.reduceat(ids, head), np.diff(np.append(head, len(order))))
            starts.append(start[real & (least < ids)])
    found = np.sort(np.concatenate(starts))
    if not len(found):
        return found, found
    cut = np.flatnonzero(np.diff(found) != 1)
    return found[np.append(0, cut + 1)], found[np.append(cut, len(found) - 1)]


def binaries(column) -> list:
    return [x.as_buffer() for x in column]


def joined(column, dtype) -> np.ndarray:
    """Packed arrays of several rows as one array."""
    return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x, dtype) for x in binaries(column))])


def packed(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


ANCHORS = pa.schema([("grp", pa.int32()), ("docs", pa.binary()), ("names", pa.binary())])
SHARED = pa.schema([("block", pa.int32()), ("docs", pa.binary()), ("anchors", pa.binary()), ("dest", pa.binary())])
TEXTS = pa.schema([("dest", pa.int32()), ("block", pa.int32()), ("docs", pa.binary()), ("rows", pa.binary()),
                   ("offsets", pa.binary()), ("sizes", pa.binary()), ("data", pa.binary())])
FOUND = pa.schema([("block", pa.int32()), ("rows", pa.binary()), ("first", pa.binary()), ("last", pa.binary())])


def spark_schema(schema: pa.Schema) -> T.StructType:
    kinds = {pa.int32(): T.IntegerType(), pa.binary(): T.BinaryType()}
    return T.StructType([T.StructField(f.name, kinds[f.type]) for f in schema])


def in_order(ids: list, texts: list[bytes]) -> list[int]:
    """Row numbers of a block by id and text, the same whenever the block is read."""
    return sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k] or 0, texts[k]))


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes; a null text is empty. Strings are judged on the
    input, not on what is left, and never cross documents. Of documents with
    equal ids none is smaller, and a document without id neither loses bytes
    nor takes them from others. Existing columns of the four names are replaced.
    """
    if not GRAM <= length <= 255:
        raise ValueError(f"length must be from {GRAM} to 255")
    groups = group_count(docs.sparkSession)
    blocks = 4 * groups  # a task holds the texts of one block
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "_block", "_text")
    blocked = docs.withColumn("_block", F.pmod(F.coalesce(F.col(id_col), F.xxhash64(text_col)), F.lit(blocks)).cast("int")) \
                  .withColumn("_text", F.coalesce(F.col(text_col), F.lit("")).cast("binary"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for data, ends, number, _ in pieces(binaries(batch.column(1)), length):
                first, _, _, anchor = anchored_runs(data, ends, length)
                doc = ids[number[np.searchsorted(ends, first, side="right")]]
                name = anchor_name(anchor)
                rows = [(g, doc[r].astype(np.int64).tobytes(), name[r].tobytes())
                        for g, r in split_by(anchor_group(anchor, groups))]
                yield from packed(rows, ANCHORS).to_batches()

    def shared(table: pa.Table) -> pa.Table:
        g = np.uint64(table["grp"][0].as_py())
        doc, name = joined(table["docs"], np.int64), joined(table["names"], np.uint32)
        order = np.lexsort((doc, name))
        doc, name = doc[order], name[order]
        head = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
        sizes = np.diff(np.append(head, len(name)))
        least = np.repeat(doc[head], sizes)
        several = np.repeat(doc[head] < doc[head + sizes - 1], sizes)
        popular = np.repeat(sizes > POPULAR, sizes)
        full = (g << np.uint64(32)) | name.astype(np.uint64)
        dest = (np.where(popular, full, least.astype(np.uint64)) * MIX >> np.uint64(33)).astype(np.int64) % groups
        doc, full, dest = doc[several], full[several], dest[several].astype(np.int32)
        return packed([(b, doc[r].tobytes(), full[r].tobytes(), dest[r].tobytes())
                       for b, r in split_by(doc % blocks)], SHARED)

    def passages(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            block = left["_block"][0].as_py()
            ids, texts = left[id_col].to_pylist(), binaries(left["_text"])
            texts = [bytes(x) for x in texts]
            order = in_order(ids, texts)
            order = [k for k in order if ids[k] is not None]
            known = joined(right["anchors"], np.uint64)
            sent = joined(right["dest"], np.int32)
            known, at = np.unique(known, return_index=True)
            sent = sent[at]
            own = np.array([ids[k] for k in order], np.int64)
            for data, ends, number, offset in pieces([texts[k] for k in order], length):
                first, last, _, anchor = anchored_runs(data, ends, length)
                full = (anchor_group(anchor, groups).astype(np.uint64) << np.uint64(32)) | anchor_name(anchor).astype(np.uint64)
                where = np.minimum(np.searchsorted(known, full), len(known) - 1)
                hit = known[where] == full
                first, last, dest = first[hit], last[hit], sent[where[hit]]
                if not len(first):
                    continue
                # Neighbouring runs with one destination travel as one stretch of text.
                new = np.append(True, (first[1:] != last[:-1] + 1) | (dest[1:] != dest[:-1]))
                begin = first[new]
                end = last[np.append(np.flatnonzero(new)[1:], len(first)) - 1] + length
                dest = dest[new]
                part = np.searchsorted(ends, begin, side="right")
                row = number[part]
                at = begin - np.append(0, ends)[part] + offset[part]
                for d, r in split_by(dest):
                    out.append((d, block, own[row[r]].tobytes(), row[r].astype(np.int32).tobytes(),
                                at[r].astype(np.int64).tobytes(), (end - begin)[r].astype(np.int32).tobytes(),
                                b"".join(data[begin[k]:end[k]].tobytes() for k in r)))
        return packed(out, TEXTS)

    def repeated(table: pa.Table) -> pa.Table:
        docs_, rows, offsets, sizes = (joined(table[c], t) for c, t in (
            ("docs", np.int64), ("rows", np.int32), ("offsets", np.int64), ("sizes", np.int32)))
        block = np.repeat(table["block"].to_numpy(), [len(x) // 4 for x in binaries(table["rows"])])
        data, ends = joined(table["data"], np.uint8), np.cumsum(sizes, dtype=np.int64)
        first, last = repeated_stretches(data, ends, docs_, length)
        part = np.searchsorted(ends, first, side="right")
        shift = offsets[part] - (ends - sizes)[part]
        first, last = first + shift, last + shift
        return packed([(b, rows[part[r]].tobytes(), first[r].tobytes(), last[r].tobytes())
                       for b, r in split_by(block[part])], FOUND)

    out_fields = [f for f in docs.schema.fields] + [
        T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        texts = [bytes(x) for x in binaries(left["_text"])]
        ids = left[id_col].to_pylist()
        order = in_order(ids, texts)
        row, first, last = (joined(right[c], t) if right.num_rows else np.zeros(0, t)
                            for c, t in (("rows", np.int32), ("first", np.int64), ("last", np.int64)))
        kept, removed, spans = list(texts), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for r, at in split_by(row):
            k = order[r]
            at = at[np.argsort(first[at])]
            begin, end = first[at], np.maximum.accumulate(last[at]) + length
            new = np.append(True, begin[1:] > end[:-1])
            begin, end = begin[new], end[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
            rest = zip(np.append(0, end), np.append(begin, len(texts[k])))
            kept[k] = b"".join(texts[k][a:b] for a, b in rest)
            removed[k], spans[k] = (end - begin).sum(), len(begin)
        out = left.drop_columns(["_block", "_text"])
        for name, values in (("kept", pa.array(kept, pa.binary())), ("n_bytes", pa.array([len(x) for x in texts], pa.int64())),
                             ("n_removed", pa.array(removed)), ("n_spans", pa.array(spans))):
            out = out.append_column(name, values)
        return out

    found = (blocked.where(F.col(id_col).isNotNull() & (F.octet_length("_text") >= length)).select(id_col, "_text")
             .mapInArrow(anchors, spark_schema(ANCHORS)).groupBy("grp").applyInArrow(shared, spark_schema(SHARED)))
    texts = blocked.groupBy("_block")
    sent = texts.cogroup(found.groupBy("block")).applyInArrow(passages, spark_schema(TEXTS))
    again = sent.groupBy("dest").applyInArrow(repeated, spark_schema(FOUND))
    return texts.cogroup(again.groupBy("block")).applyInArrow(cut, T.StructType(out_fields))


def whole_characters(kept: Column) -> Column:
    """Kept bytes as text, without characters that lost some of their bytes."""
    @F.pandas_udf("string")
    def of(parts: pd.Series) -> pd.Series:
        return parts.map(lambda b: bytes(b).decode("utf-8", "ignore"), na_action="ignore")

    return of(kept)
