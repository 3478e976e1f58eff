"""Remove lines that repeat or nearly repeat an earlier line.

A line is the set of its words. Two lines match when the Jaccard similarity of
their sets reaches a threshold. Lines of equal sets are found by hash.
Other matches come from an exact set-similarity join: words are ordered from
rare to frequent, and two similar sets must share one within a short prefix of
that order. Lines meet at each word of their prefix; pairs whose lengths or
positions rule a match out are dropped, as are those that differ in too many
bits of a 128-bit summary of their words, or of a wider one that also tells very
long lines apart; the rest is verified.

At each word a line is first compared with the earliest one that may match it.
Only lines that remain unmatched and have further candidates go on. They are
compared with the earliest lines of the word, then with the next ones, in growing
steps, until all have been compared. A family of thousands of near copies
therefore costs a few comparisons per line, and no match is lost.

The lines to take out are sent to the texts, not the texts to them: as a filter of
a few bits per line that every task can hold. It knows all of these lines and, by
chance, a few others. The few documents for which it names a wrong line are joined
with the exact numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.text import hashed_words, mix, utf8_texts
from tradelens.session import checkpoint_root, job_folder

# Counters for the frequency of words. Sharing a counter only makes the
# order less sharp; any fixed order gives the same matches.
COUNTERS = 1 << 18
COUNTERS_PER_ROW = 1 << 14
# Slots of the filters that say which lines or documents a join may need (powers of
# two). A slot in use by chance only lets a row through that the join then drops.
# Filters grow with their rows, so that this stays rare, up to 64 MB.
FEWEST_SLOTS, SLOTS_PER_ROW, MOST_SLOTS = 1 << 24, 8, 1 << 29
# A line to take out has a slot for each of these shifts of its hash.
SHIFTS = (0, 11, 22, 33)
# Bits of a word's hash that are sorted together with the number of its line.
WORD_BITS = 39
FIRST_STEP, STEP_GROWTH = 4, 16
# A line is compared at once with so many others of a word at most.
COMPARED_AT_ONCE = 1024
# Unrelated long lines differ in about 64 of the 128 bits of an entry. Where a
# match may differ in this many, only the wider summary tells them apart.
BITS_THAT_TELL = 40
TEXT_AT_ONCE = 1 << 21
DOCUMENTS_PER_BUCKET = 4000
DOCUMENTS_AT_ONCE = 500
LAST = np.iinfo(np.int64).max

PLACE = ["id", "text_key", "line"]
# Very long lines are told apart by a wider summary than the 128 bits of an entry.
SUMMARY_WORDS = 8
SUMMARY = [f"summary_{i}" for i in range(SUMMARY_WORDS)]
ENTRY = np.dtype([("bits", "<u8"), ("more_bits", "<u8"), ("line_hash", "<u4"), ("token", "<u8"), ("id", "<i8"), ("text_key", "<i4"), ("line", "<i4"), ("size", "<i4"), ("at", "<i4")])


class Lines:
    """The lines with words of some documents, and the distinct words of each."""

    def __init__(self, ids: np.ndarray, keys: np.ndarray, texts: list[bytes], wanted: np.ndarray | None = None):
        joined = b"\n".join([*texts, b""])
        ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 10)
        document = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), ends, side="right")
        number = np.arange(len(ends)) - np.searchsorted(document, document)
        if wanted is not None:
            chosen = np.flatnonzero(_in_use(wanted, _place_hashes(ids[document], keys[document], number)))
            starts = np.append(0, ends + 1)[chosen]
            joined = b"".join([joined[s : e + 1] for s, e in zip(starts.tolist(), ends[chosen].tolist(), strict=True)])
            document, number, ends = document[chosen], number[chosen], np.cumsum(ends[chosen] + 1 - starts) - 1
        starts, words = hashed_words(joined)
        line = np.repeat(np.arange(len(ends), dtype=np.uint64), np.diff(np.searchsorted(starts, ends), prepend=0))
        if len(ends) >> 64 - WORD_BITS:
            raise ValueError(f"a text has more than {1 << 64 - WORD_BITS} lines")
        found = np.sort(line << np.uint64(WORD_BITS) | words >> np.uint64(64 - WORD_BITS))
        found = found[np.diff(found, prepend=~found[:1]) != 0]
        self.tokens, line = found << np.uint64(64 - WORD_BITS), (found >> np.uint64(WORD_BITS)).astype(np.int64)
        first = np.flatnonzero(np.diff(line, prepend=-1))
        own, self.size = line[first], np.diff(np.append(first, len(line))).astype(np.int32)
        self.owner = np.repeat(np.arange(len(first)), self.size)
        self.id, self.text_key, self.line = ids[document[own]], keys[document[own]], number[own].astype(np.int32)
        # Equal for lines of the same words.
        self.hash = np.add.reduceat(mix(self.tokens), first) if len(first) else np.empty(0, np.uint64)

    def summaries(self, parts: int) -> np.ndarray:
        """``parts`` (a power of two) 64-bit numbers for each line. Each word flips one of
        their bits, so lines differ in no more bits than words."""
        if not len(self.size):
            return np.empty((parts, 0), np.uint64)
        mixed = mix(self.tokens ^ np.uint64(0x9E3779B97F4A7C15))
        flips, part = np.uint64(1) << (mixed >> np.uint64(58)), mixed & np.uint64(parts - 1)
        first = np.cumsum(self.size) - self.size
        return np.stack([np.bitwise_xor.reduceat(np.where(part == i, flips, np.uint64(0)), first) for i in range(parts)])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Ids, text keys and texts, a bounded amount of text at a time."""
    for batch in batches:
        ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        ends, start = np.cumsum(pc.binary_length(batch.column(2)).to_numpy()), 0
        while start < len(ends):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + TEXT_AT_ONCE)))
            yield ids[start:end], keys[start:end], utf8_texts(batch.column(2).slice(start, end - start))
            start = end


def _place_hashes(ids: np.ndarray, keys: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Hash of every line's place, from which its slots in a filter follow."""
    with np.errstate(over="ignore"):
        place = np.asarray(ids).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(keys).astype(np.uint64)
        place = np.atleast_1d(place + np.asarray(lines).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        return mix(place)


def _in_use(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the slots of these hashes are in use."""
    slots = hashes & np.uint64(8 * len(filter_bits) - 1)
    return (filter_bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(46)).astype(np.int64)


def _written(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read back from shared storage."""
    path = job_folder(rows.sparkSession, "line-dedup", fresh=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _line_hashes(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Place, ``hash`` and ``size`` of every line, and the size class (a power of
    two) of each counter over the words of all lines."""
    names = [*PLACE, "hash", "size", "part", "counts"]
    schema = "id long, text_key int, line int, hash long, size int, part int, counts binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for portion in _portions(batches):
            lines = Lines(*portion)
            total += np.bincount(_counter(lines.tokens), minlength=COUNTERS)
            found = (lines.id, lines.text_key, lines.line, lines.hash, lines.size)
            columns = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in found]
            empty = [pa.nulls(len(found[0]), pa.int32()), pa.nulls(len(found[0]), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns + empty, names)
        if total.any():
            parts = [part.tobytes() for part in total.reshape(-1, COUNTERS_PER_ROW)]
            empty = [pa.nulls(len(parts), t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        rows = [pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["part", "counts"])

    lines = _written(documents.mapInArrow(read, schema))
    counters = lines.where("part IS NOT NULL").select("part", "counts")
    total = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.int64)
    for row in counters.repartition("part").mapInArrow(add, counters.schema).collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return lines.where("part IS NULL").drop("part", "counts"), np.minimum(np.log2(total.ravel() + 1), 31).astype(np.uint8)


def prefix_entries(lines: Lines, frequency: np.ndarray, threshold: float) -> np.ndarray:
    """An entry for each word in the prefix of each distinct line.

    Words are ordered by frequency class, then hash. A set of n needs its
    first n - ceil(t n) + 1 to meet every set with a similarity of t or more.
    """
    first = np.lexsort((lines.line, lines.text_key, lines.id, lines.hash))
    repeated = np.zeros(len(first), bool)
    repeated[first[1:]] = lines.hash[first[1:]] == lines.hash[first[:-1]]
    kept = ~repeated[lines.owner]
    tokens, owner = lines.tokens[kept], lines.owner[kept]
    hashed = tokens >> np.uint64(64 - WORD_BITS) & np.uint64((1 << WORD_BITS - 5) - 1)
    order = frequency[_counter(tokens)].astype(np.uint64) << np.uint64(WORD_BITS - 5) | hashed
    keys = np.sort(owner.astype(np.uint64) << np.uint64(WORD_BITS) | order)
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    owner = (keys >> np.uint64(WORD_BITS)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.empty(0, np.int64)
    size = np.diff(np.append(start, len(owner)))
    at, size = np.arange(len(owner)) - np.repeat(start, size), np.repeat(size, size)
    prefix = at < size - np.ceil(threshold * size - 1e-9) + 1
    owner = owner[prefix]
    out = np.empty(len(owner), ENTRY)
    # Half of the hash is enough: equal lines also agree in their bits.
    out["token"], out["line_hash"] = keys[prefix] & np.uint64((1 << WORD_BITS) - 1), lines.hash[owner] >> np.uint64(32)
    out["bits"], out["more_bits"] = lines.summaries(2)[:, owner]
    out["id"], out["text_key"], out["line"] = lines.id[owner], lines.text_key[owner], lines.line[owner]
    out["size"], out["at"] = size[prefix], at[prefix]
    return out


def with_candidates(entries: np.ndarray, word: np.ndarray, threshold: float, first: np.ndarray | None = None, more: np.ndarray | None = None) -> np.ndarray:
    """Which entries may have a match at their word, judged by the lines' bits,
    sizes and the place of the word in each.

    ``word`` numbers the words of the entries. An entry with more than
    ``COMPARED_AT_ONCE`` others in reach may always match, and so may those.

    ``first`` is lowered, where given, to the position of the earliest entry that
    may match, and ``more`` is set for entries that may match others before them
    as well. For that, the entries of a word stand from the earliest.
    """
    first = np.full(len(entries), len(entries)) if first is None else first
    more = np.zeros(len(entries), bool) if more is None else more
    candidates = np.zeros(len(entries), np.int64)
    sizes = entries["size"].astype(np.int64)
    order = np.argsort(word << 32 | sizes)
    entries, word, size = entries[order], word[order], sizes[order].astype(np.float64)
    bits, more_bits, left = entries["bits"], entries["more_bits"], size - entries["at"]
    # The smaller of two similar sets has their first common word in a shorter prefix.
    smaller = np.flatnonzero(left >= 2 * size * threshold / (1 + threshold) - 1e-9)
    least = np.ceil(threshold * size - 1e-9).astype(np.int64)
    key = word << 32 | sizes[order]
    low = np.searchsorted(key[smaller], word << 32 | least)
    high = np.searchsorted(smaller, np.arange(len(entries)))
    reach = high - low
    may = reach > COMPARED_AT_ONCE
    bounds = np.bincount(low[may], minlength=len(smaller) + 1) - np.bincount(high[may], minlength=len(smaller) + 1)
    may[smaller[np.cumsum(bounds)[:-1] > 0]] = True
    more[order[may]] = True
    later = np.flatnonzero((reach > 0) & (reach <= COMPARED_AT_ONCE))
    for gap in range(1, COMPARED_AT_ONCE + 1):
        later = later[reach[later] >= gap]
        if not len(later):
            break
        earlier = smaller[high[later] - gap]
        both = size[later] + size[earlier]
        differing = np.bitwise_count(bits[later] ^ bits[earlier]) + np.bitwise_count(more_bits[later] ^ more_bits[earlier])
        most = both * (1 - threshold) / (1 + threshold) + 1e-9
        alike = differing <= most
        alike &= np.minimum(left[later], left[earlier]) >= both * threshold / (1 + threshold) - 1e-9
        may[later[alike]] = may[earlier[alike]] = True
        one, other, told = order[later[alike]], order[earlier[alike]], most[alike] < BITS_THAT_TELL
        behind = np.maximum(one, other)
        more[behind[~told]] = True
        np.add.at(candidates, behind, 1)
        np.minimum.at(first, behind[told], np.minimum(one, other)[told])
    more[candidates > 1] = True
    found = np.empty(len(entries), bool)
    found[order] = may
    return found


def _packed(entries: np.ndarray) -> bytes:
    """Entries compressed: hashes and bits as they are, the rest by byte position, where most bytes repeat."""
    rows, hashed = entries.view(np.uint8).reshape(-1, ENTRY.itemsize), ENTRY.fields["token"][1]
    return zstandard.compress(rows[:, :hashed].tobytes() + rows[:, hashed:].T.tobytes(), 1)


def _unpacked(block: bytes) -> np.ndarray:
    data, hashed = np.frombuffer(zstandard.decompress(block), np.uint8), ENTRY.fields["token"][1]
    rows = np.empty((len(data) // ENTRY.itemsize, ENTRY.itemsize), np.uint8)
    rows[:, :hashed] = data[: len(rows) * hashed].reshape(-1, hashed)
    rows[:, hashed:] = data[len(rows) * hashed :].reshape(-1, len(rows)).T
    return rows.view(ENTRY).ravel()


def _shared_entries(documents: DataFrame, frequency: np.ndarray, threshold: float, buckets: int) -> DataFrame:
    """Entries of the words at which distinct lines meet that may match, with
    ``rank``, the line's place among them from the earliest, the place of the first
    line that may match, and whether there may be ``more`` before this one."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            entries = prefix_entries(Lines(*portion), frequency, threshold)
            bucket = (mix(entries["token"]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            entries, bucket = entries[order], bucket[order]
            starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else []
            blocks = [_packed(part) for part in np.split(entries, starts[1:])] if len(bucket) else []
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts] if len(bucket) else [], pa.int64()), pa.array(blocks, pa.binary())], ["bucket", "entries"])

    def meet(table: pa.Table) -> pa.Table:
        entries = np.concatenate([_unpacked(block) for block in table.column("entries").to_pylist()])
        # Most words occur once; drop them before the costly sort.
        order = np.argsort(entries["token"])
        token = entries["token"][order]
        same = np.concatenate([[False], token[1:] == token[:-1], [False]])
        entries = entries[order[same[1:] | same[:-1]]]
        within = entries["text_key"].astype(np.int64) << 32 | entries["line"]
        entries = entries[np.lexsort([within, entries["id"], entries["token"]])]
        # Of equal lines at a word, the earliest stands for all.
        line = mix(mix(mix(entries["token"]) + entries["bits"]) + entries["more_bits"]) + entries["line_hash"]
        order = np.argsort(line, kind="stable")
        repeated = np.zeros(len(entries), bool)
        repeated[order[1:]] = line[order[1:]] == line[order[:-1]]
        entries = entries[~repeated]
        start = np.flatnonzero(np.concatenate([[True], entries["token"][1:] != entries["token"][:-1]])[: len(entries)])
        sizes = np.diff(np.append(start, len(entries)))
        rank = np.arange(len(entries)) - np.repeat(start, sizes)
        first, more = np.full(len(entries), len(entries)), np.zeros(len(entries), bool)
        several = with_candidates(entries, np.repeat(np.arange(len(sizes)), sizes), threshold, first, more)
        found, rank, first = entries[several], rank[several], first[several]
        none = first == len(entries)
        firsts = entries[np.where(none, 0, first)]
        columns = {"token": found["token"].astype(np.int64), **{f: found[f] for f in [*PLACE, "size", "at"]}}
        hashes = _place_hashes(found["id"], found["text_key"], found["line"])
        columns |= {"rank": rank, "place_hash": hashes.view(np.int64), "more": more[several]}
        table = {k: pa.array(np.ascontiguousarray(v)) for k, v in columns.items()}
        return pa.table(table | {f"first_{f}": pa.array(np.ascontiguousarray(firsts[f]), mask=none) for f in PLACE})

    dealt = documents.mapInArrow(deal, "bucket long, entries binary")
    schema = "token long, id long, text_key int, line int, size int, at int, rank long, place_hash long, more boolean"
    schema += ", first_id long, first_text_key int, first_line int"
    return dealt.groupBy("bucket").applyInArrow(meet, schema)


def _slots_in_use(rows: DataFrame, hashed: Column, count: int) -> Broadcast:
    """A bit for each slot of a filter, set where a row's hash has it. There are ``count`` rows at most."""
    slots = min(max(FEWEST_SLOTS, 1 << (SLOTS_PER_ROW * count).bit_length()), MOST_SLOTS)
    slot = hashed.bitwiseAND(F.lit(slots - 1)) + 1  # bitmap parts count from 1
    parts = rows.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(slots // 8, np.uint8)
    for row in parts.collect():
        start = (row["part"] - 1) * 4096
        bits[start : start + 4096] |= np.frombuffer(row["bits"], np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bits)


def _may_match(rows: DataFrame, count: int, *columns: str) -> Column:
    """Whether ``columns`` may equal the columns of some of the ``count`` ``rows``:
    always true if they do, and rarely if they do not."""
    used = _slots_in_use(rows, F.xxhash64(*rows.columns), count)

    @F.arrow_udf("boolean")
    def in_use(hashes: pa.Array) -> pa.Array:
        return pa.array(_in_use(used.value, hashes.to_numpy().view(np.uint64)))

    return in_use(F.xxhash64(*columns))


def _lines_in_use(removed: DataFrame) -> Broadcast:
    """A filter of the lines in ``removed`` (id, text key, line), with some slots for each."""

    @F.arrow_udf("long")
    def place_hash(ids: pa.Array, keys: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array(_place_hashes(ids.to_numpy(), keys.to_numpy(), numbers.to_numpy()).view(np.int64))

    hashes = removed.select(place_hash(*removed.columns).alias("hash"))
    shifted = F.explode(F.array(*[F.shiftrightunsigned("hash", shift) for shift in SHIFTS]))
    return _slots_in_use(hashes.select(shifted.alias("hash")), F.col("hash"), len(SHIFTS) * removed.count())


def _marked_lines(used: Broadcast, identity: list[Column], text: Column, in_doubt: Broadcast | None = None) -> Column:
    """Numbers of the lines of a text that the filter ``used`` knows: all that it was
    made of and, rarely, others. Null for documents that the filter ``in_doubt`` knows."""

    def marked(ids: pa.Array, keys: pa.Array, counts: pa.Array, hashes: pa.Array) -> pa.Array:
        found, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int32)]
        for start in range(0, len(ids), DOCUMENTS_AT_ONCE):
            own_ids, own_keys, lines = (c.slice(start, DOCUMENTS_AT_ONCE).to_numpy() for c in (ids, keys, counts))
            document = np.repeat(np.arange(len(lines)), lines)
            number = np.arange(len(document)) - np.repeat(np.cumsum(lines) - lines, lines)
            places = _place_hashes(own_ids[document], own_keys[document], number)
            known = np.logical_and.reduce([_in_use(used.value, places >> np.uint64(shift)) for shift in SHIFTS])
            found.append(number[known].astype(np.int32))
            sizes.append(np.bincount(document[known], minlength=len(lines)).astype(np.int32))
        ends = np.cumsum(np.concatenate(sizes), dtype=np.int32)
        unknown = None if in_doubt is None else pa.array(_in_use(in_doubt.value, hashes.to_numpy().view(np.uint64)))
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)), mask=unknown)

    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    # Marked as nondeterministic, it runs once per row, also where rows are filtered by it.
    return F.arrow_udf(marked, "array<int>").asNondeterministic()(*identity, breaks + 1, F.xxhash64(*identity))


def _word_sets(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """The words of the lines that ``entries`` name (and of a few others), and a summary of them."""
    shared = _slots_in_use(entries, F.col("place_hash"), entries.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            lines = Lines(*portion, wanted=shared.value)
            # Four bytes a word: within two lines, equal ones by chance are out of reach.
            sets = np.split((lines.tokens >> np.uint64(32)).astype(np.uint32).view(np.int32), np.flatnonzero(np.diff(lines.owner)) + 1) if len(lines.owner) else []
            columns = [pa.array(lines.id), pa.array(lines.text_key), pa.array(lines.line), pa.array([np.unique(s) for s in sets], pa.list_(pa.int32()))]
            columns += [pa.array(part.view(np.int64)) for part in lines.summaries(SUMMARY_WORDS)]
            yield pa.RecordBatch.from_arrays(columns, [*PLACE, "words", *SUMMARY])

    return documents.mapInArrow(read, f"id long, text_key int, line int, words array<int>, {', '.join(f'{c} long' for c in SUMMARY)}")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Places of the lines whose words are similar to those of a line they are paired with."""
    pairs = _written(pairs.distinct())
    count = pairs.count()
    # Only sets that a pair needs are shuffled.
    own = sets.where(_may_match(pairs.select(*PLACE), count, *PLACE))
    others = sets.where(_may_match(pairs.select(*[f"{c}_2" for c in PLACE]), count, *PLACE))
    others = others.select(*[F.col(c).alias(f"{c}_2") for c in PLACE], F.col("words").alias("words_2"))
    both = pairs.join(own, PLACE).join(others, [f"{c}_2" for c in PLACE])
    common = F.size(F.array_intersect("words", "words_2"))
    union = F.size("words") + F.size("words_2") - common
    return both.where(common >= threshold * union - 1e-9).select(*PLACE).distinct().checkpoint()


def _near_matches(documents: DataFrame, frequency: np.ndarray, threshold: float, buckets: int) -> DataFrame:
    """Places of the lines that are similar to an earlier, different line."""
    entries = _written(_shared_entries(documents, frequency, threshold, buckets))
    sets = _written(_word_sets(documents, entries))
    words = sets.drop(*SUMMARY)
    firsts = entries.where("first_id IS NOT NULL").select(*PLACE, *[F.col(f"first_{c}").alias(f"{c}_2") for c in PLACE])
    found = _similar(firsts, words, threshold)
    # Only words at which an unmatched line has further candidates are looked at again.
    entries = entries.select("token", *PLACE, "size", "at", "rank", "more")
    waiting = entries.where("more").join(found, PLACE, "left_anti").select("token")
    entries = entries.where(_may_match(waiting, entries.count(), "token"))
    entries = _written(entries.join(sets.select(*PLACE, *SUMMARY).dropDuplicates(PLACE), PLACE))
    waiting, low, high = entries.where("more").join(found, PLACE, "left_anti").checkpoint(), 0, FIRST_STEP
    earlier = [F.col(c).alias(f"{c}_2") for c in [*PLACE, "size", "at", "rank", *SUMMARY]]
    differing = reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_2"))) for c in SUMMARY])
    overlap = F.col("size") + F.col("size_2")
    least = F.ceil(overlap * threshold / (1 + threshold) - 1e-9)
    while not waiting.isEmpty():
        step = entries.where(F.col("rank").between(low, high - 1)).select("token", *earlier)
        pairs = (
            waiting.join(step, "token")
            .where("rank > rank_2")
            .where(differing <= overlap * (1 - threshold) / (1 + threshold) + 1e-9)
            .where(F.least("size", "size_2") >= threshold * F.greatest("size", "size_2"))
            .where(F.least(F.col("size") - F.col("at"), F.col("size_2") - F.col("at_2")) >= least)
            .select(*PLACE, *[f"{c}_2" for c in PLACE])
        )
        matched = _similar(pairs, words, threshold)
        found = found.union(matched)
        waiting = waiting.where(F.col("rank") > high).join(matched, PLACE, "left_anti").checkpoint()
        low, high = high, high * STEP_GROWTH
    return found


def drop_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents without the lines that match an earlier one, and
    ``removed_lines``, the numbers (from 0) of the lines taken out.

    Earlier means in a document with a smaller id (null last), or higher up in
    the same one. Case of A-Z and the kind of white space do not count. Nor do the
    order of words and repeats within a line. Blank lines stay. Every row stays,
    also one that loses all its text; a null text stays null. Rows that share id and text count as one
    document.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    count = documents.count()
    buckets = max(32, count // DOCUMENTS_PER_BUCKET)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    own_id = F.coalesce(F.col(id_column).cast("long"), F.lit(int(LAST)))
    # A hash of the text tells rows with equal ids apart; without such rows there is nothing to send.
    unique = documents.groupBy(own_id).count().where("count > 1").isEmpty()
    text_key = F.lit(0) if unique else F.xxhash64(text).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
    identity = [own_id.alias("id"), text_key.alias("text_key")]
    narrow = documents.select(*identity, text.alias("text"))

    hashed, frequency = _line_hashes(narrow)
    near = _near_matches(narrow, frequency, threshold, buckets)

    place = F.struct(*PLACE)
    first = hashed.groupBy("hash", "size").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    equal = hashed.join(first.select("hash", "size", "first"), ["hash", "size"]).where(place > F.col("first")).select(*PLACE)

    removed = near.union(equal).groupBy("id", "text_key").agg(F.array_sort(F.collect_set("line")).alias("removed_lines"))
    names = {"id": "__id", "text_key": "__text_key", "removed_lines": "__removed"}
    removed = _written(removed.withColumnsRenamed(names))
    own = ["__id", "__text_key"]
    used = _lines_in_use(removed.select(*own, F.explode("__removed").alias("line")))
    named = documents.withColumns(dict(zip(own, identity, strict=True)))
    marked = named.select(*own, _marked_lines(used, identity, text).alias("__removed"))
    mistaken = marked.where(F.size("__removed") > 0).join(removed, [*own, "__removed"], "left_anti")
    # Only documents with a line marked by mistake are shuffled.
    in_doubt = _slots_in_use(mistaken.select(*own), F.xxhash64(*own), count)
    named = named.withColumn("__removed", _marked_lines(used, identity, text, in_doubt))
    exact = named.where("__removed IS NULL").drop("__removed").join(removed, own, "left")
    joined = named.where("__removed IS NOT NULL").unionByName(exact)
    numbers = F.coalesce("__removed", F.array().cast("array<int>"))
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i))
    clean = F.when(F.size(numbers) > 0, F.array_join(kept, "\n")).otherwise(F.col(text_column))
    columns = [clean.alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns if c != "removed_lines"]
    return joined.select(*columns, numbers.alias("removed_lines"))
