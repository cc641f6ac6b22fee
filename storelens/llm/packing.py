"""Packing tokenised documents into sequences by bin completion.

How documents can share sequences depends only on their lengths, and there are at most as
many lengths as a sequence has tokens.  So the packing is planned on the count of pieces
of each length, a table whose size does not grow with the corpus, and Spark then gives
every piece its place by its rank among the pieces of its length.

The plan completes one sequence after another around the largest piece left.  A
branch-and-bound search goes through the fillings of the remaining room, larger pieces
first (a filling that could hold a larger piece instead is dominated), starts from the
best-fit filling, and stops when nothing is wasted.  Each filling is used as often as the
counts allow.

If the tokens would fit into fewer sequences, the last ones are opened again, then more of
them and in the end all, and every way to complete them is tried that does not waste too
much.  ``packing_plan`` says how to lift the limit on that search.

Defined results for odd input: a null or empty text is a document of its end token alone;
only documents longer than a sequence are cut; repeated rows are packed separately; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.common import read_table, running_total, stored

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
TOKENIZER = "word_bpe_49k.json"
# To bound a task's memory, words are forgotten that didn't occur again while so many others did.
KNOWN_WORDS = 500_000
# Pieces are handed to Spark in batches of this size.
OUTPUT_ROWS = 1000
# The search for one filling keeps the best one found after so many steps.
SEARCH_STEPS = 300
# Work spent on saving sequences where the tokens would fit into fewer: each filling tried
# counts once for every length there is to choose from.  ``math.inf`` tries all.
REPACK_STEPS = 500_000


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit numbers, for a tokenizer that never joins words.

    Such a tokenizer splits at white space, and between letters and punctuation, before it
    merges anything, so each word has to be looked up only once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _tokens(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Look up new words; those of letters, with or without punctuation after them, in one text."""
        plain, texts, parts = [], [], []
        for word in words:
            text = word.decode()
            letters = text.rstrip(punctuation)
            if letters.isalpha():
                plain.append(word)
                texts.append(text)
                parts.append(1 if letters == text else 2)
            else:
                self.known[word] = self._tokens(text)
        ids = self._tokens(" ".join(texts))
        ends = np.flatnonzero(self.closing[np.frombuffer(ids, "<u4")])
        last = np.cumsum(parts, dtype=np.int64)
        if plain and last[-1] == len(ends):
            cuts = (4 * ends[last - 1] + 4).tolist()
            self.known.update(zip(plain, (ids[a:b] for a, b in zip([0, *cuts], cuts))))
        else:  # lower-casing put a mark between some word's letters
            self.known.update(zip(plain, map(self._tokens, texts)))

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        tokens = list(map(self.known.get, words))
        new = [i for i, known in enumerate(tokens) if known is None]
        if new:
            wanted = {words[i] for i in new}
            again = [word for word in wanted if word in self.older]
            self.known.update(zip(again, map(self.older.get, again)))
            self._learn(list(wanted.difference(again)))
            for i in new:
                tokens[i] = self.known[words[i]]
        return b"".join(tokens)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(path)


def compact(ids: bytes) -> bytes:
    """One or more 32-bit numbers, compressed; as 16-bit ones if they are small enough."""
    numbers = np.frombuffer(ids, "<u4")
    return zlib.compress(numbers.astype("<u2") if numbers.max() < 2**16 else numbers, 1)


def expanded(data: bytes, length: int) -> bytes:
    """The ``length`` 32-bit numbers that ``compact`` was given."""
    numbers = zlib.decompress(data)
    return np.frombuffer(numbers, f"<u{len(numbers) // length}").astype("<u4").tobytes()


def token_pieces(
    docs: DataFrame, tokenizer: str = TOKENIZER, end_token: int = END_TOKEN, capacity: int = SEQUENCE_TOKENS,
    compressed: bool = False,
) -> DataFrame:
    """The documents' tokens, cut where they exceed ``capacity``.

    ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (little-endian 32-bit numbers).  ``tokenizer`` is a file, in the folder that the
    environment variable TOKENIZER_DIR names on every machine unless the path is absolute.
    ``compressed`` ids take about a third of the space; ``expanded`` undoes it.
    """
    end = np.array([end_token], "<u4").tobytes()

    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                ids = words.encode(text.as_py() or b"") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, start // 4, len(part) // 4, compact(part) if compressed else part))
                    if len(rows) == OUTPUT_ROWS:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def best_filling(counts: np.ndarray, room: int, steps: int = SEARCH_STEPS) -> list[int]:
    """Lengths, largest first, that fill ``room`` with the least waste.

    ``counts`` has the pieces left of each length from 0 on.
    """
    def best_fit(room: int, largest: int) -> list[int]:
        taken: list[int] = []
        at = min(room, largest)
        while at > 0:
            fitting = np.flatnonzero(counts[1 : at + 1])
            if not fitting.size:
                break
            length = int(fitting[-1]) + 1
            times = min(room // length, int(counts[length]))
            taken += [length] * times
            room -= times * length
            at = min(room, length - 1)
        return taken

    best = best_fit(room, room)
    waste = room - sum(best)

    def search(room: int, largest: int, chosen: list[int]) -> None:
        nonlocal best, waste, steps
        steps -= 1
        # Two pieces that fill the room exactly, the larger one as large as can be.
        high = np.arange(min(room - 1, largest), (room - 1) // 2, -1)
        pairs = high[(counts[high] > 0) & (counts[room - high] > (high == room - high))]
        if pairs.size:
            best, waste = [*chosen, int(pairs[0]), room - int(pairs[0])], 0
            return
        for length in np.flatnonzero(counts[1 : min(room, largest) + 1])[::-1] + 1:
            if steps <= 0 or not waste:
                return
            length = int(length)
            counts[length] -= 1
            rest = best_fit(room - length, length)
            if (left := room - length - sum(rest)) < waste:
                best, waste = [*chosen, length, *rest], left
            if waste and room - length > 1 and len(chosen) < 6:
                search(room - length, length, [*chosen, length])
            counts[length] += 1

    if waste:
        search(room, room, [])
    return best


def _fillings(lengths: list[int], counts: list[int], room: int, at: int = 0, chosen: tuple[int, ...] = ()) -> Iterator[tuple[int, ...]]:
    """Every filling of ``room`` to which no piece that is left can be added, larger pieces first.

    ``lengths`` falls, and ``counts`` has the pieces left of each.  While a filling is in
    use, its pieces are taken out of ``counts``.
    """
    if not any(count and length <= room for length, count in zip(lengths[::-1], counts[::-1])):
        yield chosen
        return
    for i in range(at, len(lengths)):
        most = min(room // lengths[i], counts[i])
        for times in range(most, 0, -1):
            counts[i] -= times
            yield from _fillings(lengths, counts, room - times * lengths[i], i + 1, chosen + (lengths[i],) * times)
            counts[i] += times


def repacked(pieces: Counter, capacity: int, sequences: int, steps: float) -> tuple[list[tuple[int, ...]] | None, float]:
    """``pieces`` (by length) in at most ``sequences`` sequences, if there is a way, and the steps left.

    Each sequence takes the largest piece left and is completed in every way that wastes
    no more than may be wasted in all; what was left in vain once is not tried again.
    """
    lengths = sorted(pieces, reverse=True)
    counts, spare = [pieces[length] for length in lengths], sequences * capacity - sum(length * n for length, n in pieces.items())
    if spare < 0:
        return None, steps

    def completions() -> Iterator[tuple[int, ...]]:
        first = next(i for i, count in enumerate(counts) if count)
        counts[first] -= 1
        for rest in _fillings(lengths, counts, capacity - lengths[first], first):
            yield (lengths[first], *rest)
        counts[first] += 1

    open_sequences, chosen, wasted, seen = [completions()], [], [0], set()
    while open_sequences and steps > 0:
        steps -= len(lengths)
        if len(chosen) == len(open_sequences):  # the last choice led nowhere
            chosen.pop()
            wasted.pop()
        filling = next(open_sequences[-1], None)
        if filling is None:
            open_sequences.pop()
            continue
        waste = wasted[-1] + capacity - sum(filling)
        chosen.append(filling)
        wasted.append(waste)
        if not any(counts):
            return chosen, steps
        state = hashlib.blake2b(np.array([len(chosen), *counts]).tobytes(), digest_size=16).digest()
        if waste <= spare and state not in seen:
            seen.add(state)
            open_sequences.append(completions())
    return None, steps


def tightened(fillings: list[tuple[tuple[int, ...], int]], capacity: int, steps: float) -> list[tuple[tuple[int, ...], int]]:
    """``fillings`` (with how often each is used) in fewer sequences while the tokens would fit into fewer.

    The last sequences are opened again, twice as many each time and in the end all, and
    their pieces packed into one sequence less.
    """
    tokens = sum(times * sum(filling) for filling, times in fillings)
    used = sum(times for _, times in fillings)
    reopened = 2
    while steps > 0 and used > -(-tokens // capacity):
        kept, pieces, freed = list(fillings), Counter(), 0
        while kept and freed < reopened:
            filling, times = kept.pop()
            again = min(times, reopened - freed)
            if times > again:
                kept.append((filling, times - again))
            freed += again
            pieces.update({length: n * again for length, n in Counter(filling).items()})
        better, steps = repacked(pieces, capacity, freed - 1, steps)
        if better is not None:
            fillings, used = kept + [(filling, 1) for filling in better], used - 1
        elif freed == used:
            break  # nothing left to open
        else:
            reopened *= 2
    return fillings


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, steps: float = REPACK_STEPS) -> np.ndarray:
    """Where the pieces of each length go, as rows of
    (length, first rank, first sequence, pieces in each sequence, offset of the first), in order.

    Sequences are filled one after the other as well as possible.  If that takes more of
    them than the tokens need, earlier choices are changed for up to ``steps`` steps;
    ``math.inf`` searches until no plan can be shorter.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, pieces in counts.items():
        left[length] = pieces
    largest, fillings = capacity, []
    while True:
        while largest and not left[largest]:
            largest -= 1
        if not largest:
            break
        left[largest] -= 1
        filling = (largest, *best_filling(left, capacity - largest))
        left[largest] += 1
        uses = Counter(filling)
        times = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * times
        fillings.append((filling, times))

    ranks, rows, sequences = np.zeros(capacity + 1, np.int64), [], 0
    for filling, times in tightened(fillings, capacity, steps):
        offset = 0
        for length, uses in Counter(filling).items():
            rows.append((length, ranks[length], sequences, uses, offset))
            ranks[length] += uses * times
            offset += uses * length
        sequences += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``length``, at most ``capacity``) with their ``sequence_id`` and ``offset`` in it."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = packing_plan(counts, capacity)
    starts = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first_rank, sequence, uses, offset = plan[np.searchsorted(starts, (length << 48) + rank, side="right") - 1].T
            after, within = np.divmod(rank - first_rank, np.maximum(uses, 1))
            added = [pa.array(sequence + after), pa.array(offset + within * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *added], [*batch.schema.names[:-3], "sequence_id", "offset"])

    numbered = pieces.withColumns({"one": F.lit(1), "place": F.xxhash64(*pieces.columns)})
    ranked = running_total(numbered, ["length"], "place", "one", "rank", sum(counts.values()))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.select(*pieces.columns, "one", "place", "rank").mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer: str = TOKENIZER, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with a checksum of its tokens and its place."""
    pieces = token_pieces(docs, tokenizer, capacity=capacity)
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str = TOKENIZER, capacity: int = SEQUENCE_TOKENS, seed: int = 1) -> DataFrame:
    """The packed sequences themselves, ready to train on, in random order.

    ``sequence_id``, ``ids`` (the tokens as little-endian 32-bit numbers), and in the same
    order the ``doc_ids`` and ``lengths`` of the pieces in it.  The plan numbers sequences by
    the lengths in them; dealing them out by hash and sorting each part by another one undoes
    that, so every stretch of the result has the corpus' own mixture of sources.

    The tokens are stored once and moved twice, to rank the pieces and to join them, so they
    stay compressed until then.
    """
    placed = pack(stored(token_pieces(docs, tokenizer, capacity=capacity, compressed=True), "token-pieces"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, OUTPUT_ROWS):
                rows = batch.slice(first, OUTPUT_ROWS)
                sequences = zip(rows.column("ids"), rows.column("lengths"))
                ids = [b"".join(map(expanded, pieces.as_py(), lengths.as_py())) for pieces, lengths in sequences]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("sequence_id"), pa.array(ids, pa.binary()), rows.column("doc_ids"), rows.column("lengths")],
                    ["sequence_id", "ids", "doc_ids", "lengths"],
                )

    return (
        placed.groupBy("sequence_id").agg(parts.alias("parts"))
        .select(
            "sequence_id", F.col("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"),
        )
        .mapInArrow(joined, "sequence_id bigint, ids binary, doc_ids array<bigint>, lengths array<bigint>")
        .sortWithinPartitions(F.xxhash64("sequence_id", F.lit(seed)))
    )


def run_packing(spark: SparkSession, location: str) -> DataFrame:
    """The corpus packed into sequences of at most 4,096 tokens."""
    return packed_documents(read_table(spark, location, "documents"))
