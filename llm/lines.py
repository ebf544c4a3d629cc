"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Its words are ordered from rare to common; two lines of
which four fifths of the words agree then share a word among their first few. Such prefix
words are the keys of the join. Lengths, the place of the shared word and a 128-bit parity of
each set turn most pairs away, and the rest are decided by their full sets.

Lines with the same set are found first, by a digest of it. All but the earliest of them go,
and only that one takes part in the join: whatever is like one of them is like all.

A line needs one earlier match to be removed. So its closest candidate is tried first, and
only where that one fails are all others tried. No step forms every pair of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.packed import TABLE_BITS, bit_table, bucket_count, deal, gathered, has_bit, unpacked
from llm.words import ALPHANUMERIC, LOWER, marked_spans, mix, pieces, short_hashes, text_buffer
from pemonth.session import materialize

SIMILARITY = 0.8
#: Slots of the table of word counts. Their number is fixed, so it may be broadcast; when it
#: fills up, the order of words gets coarser and results stay.
COUNT_SLOTS = 1 << 22
#: A word with more than this share of all words has its lines dealt to tiles.
TILE_SHARE = 1 / 500
#: A word of no more lines than this is never dealt.
COMMON = 1000
#: A word is its rank, 8 bits, and 36 bits of its hash, of which the first give its slot.
_RANK, _HASH, _SLOT = np.uint64(36), np.uint64((1 << 36) - 1), np.uint64(36 - 22)
#: Bytes of a word in a stored set, and the rank of words that one line alone has.
WORD_BYTES, ONCE = 6, 5

#: Lower-cases A-Z and turns all bytes between words into zeros.
_WORDS = np.where(ALPHANUMERIC, LOWER, 0).astype(np.uint8).tobytes()


def line_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of every line, its text and its number in that text."""
    breaks = np.flatnonzero(data == 10) + 1
    own = np.searchsorted(offsets, breaks, side="right") - 1
    inner = offsets[own] != breaks
    both = np.concatenate([offsets[:-1], breaks[inner]])
    order = np.argsort(both, kind="stable")  # empty texts share their first byte with the next one
    row = np.concatenate([np.arange(len(offsets) - 1), own[inner]])[order]
    return both[order], row, np.arange(len(row)) - np.searchsorted(row, row)


def line_sets(hashes: np.ndarray, line: np.ndarray, ranks: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each line's different words: (lines, first word of each and the end, words). With ranks,
    words are short and sort by them, rare ones first; without, they are whole hashes."""
    words = hashes >> np.uint64(20 if ranks is None else 28)
    if ranks is not None:
        words |= ranks[(words >> _SLOT).astype(np.int64)].astype(np.uint64) << _RANK
    at = 0
    while at < len(line):
        to = int(np.searchsorted(line, line[at] + (1 << 19)))
        keys = (line[at:to] - line[at]).astype(np.uint64) << np.uint64(44) | words[at:to]
        order = np.argsort(keys) if ranks is None else None
        keys = np.sort(keys) if ranks is not None else keys[order]
        new = np.r_[True, keys[1:] != keys[:-1]]
        keys = keys[new]
        own = (keys >> np.uint64(44)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        yield own[first] + line[at], np.append(first, len(own)), keys & np.uint64((1 << 44) - 1) if ranks is not None else hashes[at:to][order[new]]
        at = to


def line_digests(docs: DataFrame) -> DataFrame:
    """One reading of all texts: rows (one, two, doc, line) with the 128-bit digest of each
    line's set of words, and rows (bucket, slots, counts) with the lines that have each word."""
    names = ["bucket", "slots", "counts", "one", "two", "doc", "line"]
    schema = pa.schema([pa.field(n, k) for n, k in zip(names, [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 4])])

    def rows(values: dict[str, pa.Array], n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([values.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for doc, line, first, words in _each_line(batches, None):
            np.add.at(total, (words >> np.uint64(64 - 22)).astype(np.int64), 1)
            digests = [np.add.reduceat(mix(words + np.uint64(k << 40)), first[:-1]).view(np.int64) for k in (1, 2)]
            yield rows({c: pa.array(v) for c, v in zip(names[3:], (*digests, doc, line))}, len(doc))
        used = np.flatnonzero(total)
        packed = deal(used >> 16, COUNT_SLOTS >> 16, {"slots": used.astype("<u2"), "counts": total[used]})
        yield rows(dict(zip(names, packed.columns)), packed.num_rows)

    kind = "bucket int, slots binary, counts binary, one long, two long, doc long, line long"
    return materialize(docs.mapInArrow(read, kind), "line-digests")


def word_ranks(digests: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each slot of word hashes, how common its words are: a rank on a log scale, and the
    number of tiles that their lines are dealt to."""

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(1 << 16, np.int64)
        for slots, counts in zip(group.column("slots").to_pylist(), group.column("counts").to_pylist()):
            total[unpacked(slots, "<u2")] += unpacked(counts, "<i8")
        many = np.flatnonzero(total > COMMON)
        values = {"ranks": np.minimum(np.log2(total + 1) * 5, 255).astype(np.uint8), "slots": many, "counts": total[many]}
        return pa.table({"bucket": group.column("bucket")[:1], "total": [total.sum()]} | {c: pa.array([v.tobytes()], pa.binary()) for c, v in values.items()})

    packed = digests.where("bucket is not null").select("bucket", "slots", "counts")
    rows = packed.groupBy("bucket").applyInArrow(add, "bucket int, total long, ranks binary, slots binary, counts binary").collect()
    ranks, tiles = np.zeros(COUNT_SLOTS, np.uint8), np.ones(COUNT_SLOTS, np.uint16)
    share = max(sum(row.total for row in rows) * TILE_SHARE, COMMON)
    for row in rows:
        ranks[row.bucket << 16 : (row.bucket + 1) << 16] = np.frombuffer(row.ranks, np.uint8)
        tiles[(row.bucket << 16) + np.frombuffer(row.slots, np.int64)] = np.ceil(np.frombuffer(row.counts, np.int64) / share)
    return ranks, tiles


def same_sets(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The earliest line (doc, line) of each set, and all later lines of the same sets."""
    lines = digests.where("bucket is null").select("one", "two", "doc", "line")
    sets = lines.groupBy("one", "two").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n"))
    sets = materialize(sets, "line-firsts")
    later = lines.join(sets.where("n > 1").drop("n"), ["one", "two"]).where(F.struct("doc", "line") > F.col("first"))
    return sets.select("first.doc", "first.line"), later.select("doc", "line")


def _slots(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    return (mix(mix(doc.view(np.uint64)) + line.view(np.uint64)) & np.uint64(TABLE_BITS - 1)).astype(np.int64)


def _word_slots(words: np.ndarray) -> np.ndarray:
    return (mix(words) & np.uint64(TABLE_BITS - 1)).astype(np.int64)


def line_table(lines: DataFrame) -> np.ndarray:
    """A bit table that holds the lines (doc, line), and by chance some others."""
    return bit_table(lines.select("doc", "line"), lambda batch: _slots(batch.column("doc").to_numpy(), batch.column("line").to_numpy()))


def prefix_table(sets: DataFrame) -> np.ndarray:
    """A bit table that holds the prefix words of the lines' sets, and by chance some others."""

    def slots(batch: pa.RecordBatch) -> np.ndarray:
        words, line, first = _stored(batch.column("words"))
        return _word_slots(words[np.arange(len(words)) - first[line] < _prefix(np.diff(first))[line]])

    return bit_table(sets.select("words"), slots)


def _prefix(size: np.ndarray) -> np.ndarray:
    return size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1


def _stored(sets: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of stored sets, each word's set, and the first word of each set and the end."""
    data, offsets = text_buffer(sets)
    words = np.zeros((len(data) // WORD_BYTES, 8), np.uint8)
    words[:, :WORD_BYTES] = data.reshape(-1, WORD_BYTES)
    first = offsets // WORD_BYTES
    return words.view("<u8")[:, 0], np.repeat(np.arange(len(sets)), np.diff(first)), first


def _each_line(batches: Iterator[pa.RecordBatch], ranks: np.ndarray | None, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Id of the document, number of the line, first word and words of all lines that have words, or of
    those in the table `wanted`. A line's number begins with its document's tie."""
    for batch in batches:
        for part in pieces(batch, "text", 1 << 20):
            data, offsets = text_buffer(part.column("text"))
            edges, row, number = line_places(data, offsets)
            doc, number = part.column("doc").to_numpy()[row], part.column("tie").to_numpy()[row] << 32 | number
            edges = np.append(edges, len(data))
            if wanted is not None:  # only their bytes are cut into words
                use, size = has_bit(wanted, _slots(doc, number)), np.diff(edges)
                data, edges = data[np.repeat(use, size)], np.concatenate([[0], np.cumsum(size[use])])
                doc, number = doc[use], number[use]
            data = np.frombuffer(data.tobytes().translate(_WORDS), np.uint8)
            starts, ends = marked_spans(data != 0, edges)
            hashes, line = short_hashes(data, starts, ends), np.repeat(np.arange(len(doc)), np.diff(np.searchsorted(starts, edges)))
            for lines, first, words in line_sets(hashes, line, ranks):
                if len(lines):
                    yield doc[lines], number[lines], first, words


#: What is known of a pair of lines: the later one, the earlier one, how many places of their
#: parities differ, and how many candidates the later line has.
PAIR = ["doc", "line", "other_doc", "other_line", "distance", "found"]


def candidates(docs: DataFrame, ranks, firsts, asked=None) -> DataFrame:
    """Pairs of lines that may be alike. Only lines of the table `firsts` take part. For each
    of its prefix words a line gets its closest candidate and the number found, which is more
    than one if the search ended before all were looked at; these pairs come packed, dealt to
    buckets by the later line. With `asked`, a table of lines and one of words, those lines get
    all of them, a row for each, and no other words are looked at."""
    count = bucket_count(docs.sparkSession)
    kinds = {"key": "<u4", "doc": "<i8", "line": "<i8", "size": "<i4", "place": "<i4", "parity": "<u8", "ask": "u1", "parity2": "<u8"}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, tiles = ranks.value
        for doc, line, first, words in _each_line(batches, rank, firsts.value):
            size = np.diff(first)
            prefix = _prefix(size)
            own = np.repeat(np.arange(len(size)), prefix)
            place = np.arange(len(own)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
            word = words[first[own] + place]
            # A set of so few words that one more or less makes it another is like no other set.
            use = (word >> _RANK > ONCE) & (SIMILARITY * (size[own] + 1) <= size[own] + 1e-9)
            if asked is not None:
                use &= has_bit(asked.value[1], _word_slots(word))
            own, place, word = own[use], place[use], word[use]
            spot = mix(words)
            bits, half = np.uint64(1) << (spot & np.uint64(63)), spot >> np.uint64(6) & np.uint64(1)
            parity, parity2 = (np.bitwise_xor.reduceat(bits * (half == k), first[:-1]) for k in (0, 1))
            ask = np.ones(len(size), bool) if asked is None else has_bit(asked.value[0], _slots(doc, line))
            # Lines of a very common word are dealt to tiles, and every two tiles meet.
            many = tiles[((word & _HASH) >> _SLOT).astype(np.int64)].astype(np.int64)
            copy = np.repeat(np.arange(len(own)), many)
            other = np.arange(len(copy)) - np.repeat(np.cumsum(many) - many, many)
            mine = ((mix(doc.view(np.uint64) + line.view(np.uint64)) >> np.uint64(20)).astype(np.int64)[own] % many)[copy]
            meeting = (np.minimum(mine, other) << 10 | np.maximum(mine, other)).astype(np.uint64)
            own, place, key = own[copy], place[copy], mix(word[copy] ^ meeting << np.uint64(44))
            values = (key, doc[own], line[own], size[own], place, parity[own], ask[own], parity2[own])
            yield deal((key >> np.uint64(40)).astype(np.int64) % count, count, {c: v.astype(kind) for (c, kind), v in zip(kinds.items(), values)})

    def match(group: pa.Table) -> pa.Table:
        key = gathered(group, "key", kinds["key"])
        slot = key & np.uint32((1 << int(4 * len(key)).bit_length()) - 1)
        several = np.bincount(slot)[slot] > 1  # a word of one line alone joins nothing
        arrays = [key[several]] + [gathered(group, c, kind)[several] for c, kind in list(kinds.items())[1:]]
        order = np.lexsort((arrays[5], arrays[0].astype(np.uint64) << np.uint64(32) | arrays[3].astype(np.uint64)))
        key, doc, line, size, place, parity, ask, parity2 = (x[order] for x in arrays)
        best, partner, found = np.full(len(key), 999), np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        # Lines of one word lie by size, so those of a size near enough to a line's lie in one run.
        sizes = key.astype(np.uint64) << np.uint64(32)
        least, most = np.ceil(SIMILARITY * size - 1e-9), np.floor((size + 1e-9) / SIMILARITY)
        begin = np.searchsorted(sizes | size.astype(np.uint64), sizes | least.astype(np.uint64))
        end = np.searchsorted(sizes | size.astype(np.uint64), sizes | most.astype(np.uint64), side="right")
        reach = most.astype(np.int64) - size  # no line alike has a parity further away
        ended = ask == 0
        pairs = []

        def compare(a: np.ndarray, b: np.ndarray) -> None:
            """Note which b may be like the a beside it, and which a need no others."""
            distance = np.bitwise_count(parity[a] ^ parity[b]) + np.bitwise_count(parity2[a] ^ parity2[b])
            near = np.flatnonzero(distance <= reach[a])
            a, b, distance = a[near], b[near], distance[near].astype(np.int64)
            both = size[a].astype(np.int64) + size[b]
            need = np.ceil(SIMILARITY / (1 + SIMILARITY) * both - 1e-9).astype(np.int64)
            fits = (doc[b] < doc[a]) | (doc[b] == doc[a]) & (line[b] < line[a])
            fits &= (distance <= both - 2 * need) & (np.minimum(size[a] - place[a], size[b] - place[b]) >= need)
            x, y, distance, close = a[fits], b[fits], distance[fits], (both - 2 * need)[fits] // 2
            np.add.at(found, x, 1)
            if asked is not None:
                pairs.append(np.stack([x, y, distance]))
                return
            nearest = np.lexsort((distance, x))
            nearest = nearest[np.diff(x[nearest], prepend=-1) != 0]
            nearest = nearest[distance[nearest] < best[x[nearest]]]
            best[x[nearest]], partner[x[nearest]] = distance[nearest], y[nearest]
            enough = x[nearest[distance[nearest] <= close[nearest]]]
            found[enough] += 1  # for those not looked at
            ended[enough] = True

        for side in (-1, 1):
            left, step = np.flatnonzero(~ended), 0
            while len(left) > 16:
                step += 1
                left = left[(left - step >= begin[left] if side < 0 else left + step < end[left]) & ~ended[left]]
                compare(left, left + side * step)
            for a in left[~ended[left]].tolist():  # the few without a match meet all others of their word at once
                b = np.arange(begin[a], a - step) if side < 0 else np.arange(a + step + 1, end[a])
                compare(np.full(len(b), a), b)
        if asked is None:
            x = np.flatnonzero(found)
            pairs = [np.stack([x, partner[x], best[x]])]
        x, y, distance = np.concatenate([np.empty((3, 0), np.int64), *pairs], axis=1)
        values = dict(zip(PAIR, (doc[x], line[x], doc[y], line[y], distance, found[x])))
        if asked is not None:
            return pa.table(values)
        return pa.Table.from_batches([deal(_slots(doc[x], line[x]) % count, count, values)])

    sent = docs.mapInArrow(send, "bucket int, " + ", ".join(f"{c} binary" for c in kinds))
    packed = "bucket int, " + ", ".join(f"{c} binary" for c in PAIR)
    return sent.groupBy("bucket").applyInArrow(match, packed if asked is None else ", ".join(f"{c} long" for c in PAIR))


def alike(docs: DataFrame, pairs: DataFrame, ranks) -> tuple[DataFrame, DataFrame]:
    """The lines (doc, line) of those pairs whose word sets have the wanted similarity, and
    the sets (doc, line, words) of all lines in the pairs."""
    other = pairs.select(F.col("other_doc").alias("doc"), F.col("other_line").alias("line"))
    table = docs.sparkSession.sparkContext.broadcast(line_table(pairs.select("doc", "line").union(other)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, line, first, words in _each_line(batches, ranks.value[0], table.value):
            data = np.ascontiguousarray(words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])
            offsets = (first * WORD_BYTES).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(line), packed], names=["doc", "line", "words"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "words"):
                (one, own, first), (two, other, second) = _stored(part.column("words")), _stored(part.column("other_words"))
                words = np.sort(np.concatenate([own.astype(np.uint64) << np.uint64(44) | one, other.astype(np.uint64) << np.uint64(44) | two]))
                both = words[1:][words[1:] == words[:-1]] >> np.uint64(44)
                common = np.bincount(both.astype(np.int64), minlength=part.num_rows)
                keep = common >= SIMILARITY * (np.diff(first) + np.diff(second) - common) - 1e-9
                yield part.select(["doc", "line"]).filter(pa.array(keep))

    found = materialize(docs.mapInArrow(sets, "doc long, line long, words binary"), "line-sets")
    others = found.select(F.col("doc").alias("other_doc"), F.col("line").alias("other_line"), F.col("words").alias("other_words"))
    joined = pairs.select("doc", "line", "other_doc", "other_line").join(found, ["doc", "line"]).join(others, ["other_doc", "other_line"])
    return joined.select("doc", "line", "words", "other_words").mapInArrow(verify, "doc long, line long").distinct(), found


def closest(pairs: DataFrame) -> DataFrame:
    """Of each line's packed candidates the closest, and how many were found for it."""

    def choose(group: pa.Table) -> pa.Table:
        values = {c: gathered(group, c, "<i8") for c in PAIR}
        order = np.lexsort([values[c] for c in ("other_line", "other_doc", "distance", "line", "doc")])
        values = {c: v[order] for c, v in values.items()}
        first = np.flatnonzero((np.diff(values["doc"], prepend=-1) != 0) | (np.diff(values["line"], prepend=-1) != 0) | (np.arange(len(order)) == 0))
        total = np.add.reduceat(values["found"], first) if len(first) else values["found"]
        return pa.table({c: v[first] for c, v in values.items() if c in PAIR[:4]} | {"found": total})

    return pairs.groupBy("bucket").applyInArrow(choose, ", ".join(f"{c} long" for c in (*PAIR[:4], "found")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, line) of each line with an earlier one like it, for docs (doc, tie, text)."""
    context = docs.sparkSession.sparkContext
    digests = line_digests(docs)
    ranks = context.broadcast(word_ranks(digests))
    firsts, later = same_sets(digests)
    firsts = context.broadcast(line_table(firsts))
    first = materialize(closest(candidates(docs, ranks, firsts)), "line-pairs")
    sure, sets = alike(docs, first, ranks)
    sure = materialize(sure, "lines-alike")
    left = materialize(sets.join(first.where("found > 1"), ["doc", "line"], "left_semi").join(sure, ["doc", "line"], "left_anti"), "lines-left")
    asked = context.broadcast((line_table(left), prefix_table(left)))
    rest = candidates(docs, ranks, firsts, asked).select("doc", "line", "other_doc", "other_line")
    rest = materialize(rest.join(left, ["doc", "line"], "left_semi").distinct(), "line-pairs")
    return later.union(sure).union(alike(docs, rest, ranks)[0])


def _unused(docs: DataFrame, name: str) -> str:
    """The name, made longer until no column has it."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines like an earlier one, with two more columns, `n_lines` and
    `removed_lines` (numbers from 0); columns of those names are replaced.

    Lines are alike if at least four fifths of their different words are common to both;
    words are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII. Earlier
    is a smaller doc_id or, in a document, a line above; a removed line still counts as
    earlier. Lines without words stay, and so do null and empty texts. Rows that share a doc_id are ordered by a hash of their texts; rows equal in both
    are one document. Rows without a doc_id come first."""
    docs = docs.drop("n_lines", "removed_lines")
    doc_name, tie_name = (_unused(docs, c) for c in ("_doc", "_tie"))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias(doc_name)
    tie = F.pmod(F.xxhash64("text"), F.lit(1 << 20)).alias(tie_name)
    keyed = docs.select("*", doc, tie)
    again = materialize(repeated_lines(keyed.select(F.col(doc_name).alias("doc"), F.col(tie_name).alias("tie"), "text")), "repeated-lines")
    losing = docs.sparkSession.sparkContext.broadcast(bit_table(again.select("doc"), lambda batch: _word_slots(batch.column("doc").to_numpy().view(np.uint64))))
    number = F.col("line").bitwiseAND(F.lit((1 << 32) - 1))
    numbers = again.groupBy(F.col("doc").alias(doc_name), F.shiftright("line", 32).alias(tie_name)).agg(F.sort_array(F.collect_set(number)).alias("removed_lines"))
    none = F.array().cast("array<bigint>")

    def part(lost: bool):
        """Takes the documents that may lose lines, or the others, which need no shuffle."""

        def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(has_bit(losing.value, _word_slots(batch.column(doc_name).to_numpy().view(np.uint64))) == lost))

        return take

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in pieces(batch, "text", 1 << 20)):
            texts, gone = part.column("text"), part.column("removed_lines")
            counts = pc.fill_null(pc.add(pc.count_substring(texts, "\n"), 1), 0).cast(pa.int64())
            losing = pc.greater(pc.list_value_length(gone), 0)
            shorter = []
            for text, numbers in zip(texts.filter(losing).to_pylist(), gone.filter(losing).to_pylist()):
                numbers = set(numbers)
                shorter.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in numbers))
            new = {"text": pc.replace_with_mask(texts, losing, pa.array(shorter, texts.type)), "n_lines": counts}
            names = part.schema.names
            yield pa.RecordBatch.from_arrays([new.get(n, part.column(n)) for n in names], names=names)

    def counted(rows: DataFrame, numbers) -> DataFrame:
        return rows.select(*docs.columns, F.lit(0).cast("long").alias("n_lines"), numbers.alias("removed_lines"), doc_name)

    whole = counted(keyed, none)
    whole = whole.mapInArrow(lambda batches: cut(part(False)(batches)), whole.schema)
    found = counted(keyed.mapInArrow(part(True), keyed.schema).join(numbers, [doc_name, tie_name], "left"), F.coalesce("removed_lines", none))
    return whole.union(found.mapInArrow(cut, found.schema)).drop(doc_name)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, in their own columns. One of which no line is
    left was a copy, and goes."""
    emptied = (F.size("removed_lines") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    return remove_repeated_lines(docs).where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without repeated lines, and which lines went."""
    return remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
