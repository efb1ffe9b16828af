"""Packing tokenised documents into sequences of bounded length.

Documents become pieces of at most ``capacity`` tokens. Each partition packs its pieces
best fit, longest first, and emits the sequences that are nearly full. The others are
merged in a tree: each node takes the underfull sequences of ``FAN_IN`` nodes as items
and packs them best fit again. Two sequences of one node never fit together, so only
the emptiest can gain by moving up; a node passes on its ``PASSED_ON`` emptiest and
emits the rest as they are. This bounds every task, the last one included.
"""

from __future__ import annotations

import os
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.tables import read
from clientlens.session import Scratch

CAPACITY = 4096
END_OF_DOCUMENT = 1
LEAF_PIECES = 50_000
FAN_IN = 16
PASSED_ON = 1000
NEARLY_FULL = 0.995
KNOWN_WORDS = 500_000
CHARACTERS_AT_ONCE = 3_000_000
#: ASCII signs that end a word of letters; an apostrophe may belong to what follows.
SIGNS = string.punctuation.replace("'", "")

_PIECES = "doc_id {}, piece int, start long, length long, ids binary"


def groups(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about ``CHARACTERS_AT_ONCE``, or of one longer text."""
    first = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size > CHARACTERS_AT_ONCE and at > first:
            yield first, at
            first, size = at, len(text or "")
    if first < len(texts):
        yield first, len(texts)


class Words:
    """Token ids of texts as little-endian 32-bit integers, remembering frequent words.

    Texts may be cut at spaces and line breaks for this, which the tokenizer drops, and
    words of letters from signs that follow them, as it never joins the two."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def ids(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Ids of each text; a null one has none."""
        for at, end in groups(texts):
            # The tokenizer lower-cases sign by sign, which differs only for a last sigma.
            group = [(t if "Σ" in t else t.lower()).replace("\n", " ") if t else "" for t in texts[at:end]]
            found = pc.split_pattern(pa.array(group, pa.large_string()), " ")
            coded = found.flatten().dictionary_encode()
            used, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            if len(self.known) > KNOWN_WORDS:
                self.known = {}
            self._learn(set(used).difference(self.known))
            parts = [self.known[w] for w in used]
            # Ids of the different words lie in one array, from which each place of a word takes its own.
            ids, sizes = np.frombuffer(b"".join(parts), "<u4"), np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            starts, size = np.cumsum(sizes) - sizes, sizes[word]
            ends = np.append(0, np.cumsum(size))
            taken = ids[np.repeat(starts[word] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
            bounds = (4 * ends[found.offsets.to_numpy()]).tolist()
            yield from (taken[a:b] for a, b in zip(bounds, bounds[1:]))

    def _learn(self, words: set[str]) -> None:
        ended = {w: core for w in words if not w.isalpha() and (core := w.rstrip(SIGNS)).isalpha()}
        new = words.difference(ended)
        new.update(p for w, core in ended.items() for p in (core, w[len(core) :]) if p not in self.known)
        letters = {p for p in new if p.isalpha()}
        if letters and not self._learn_together(list(letters)):
            letters = set()
        rest = list(new.difference(letters))
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(rest, encoded))
        self.known.update((w, self.known[core] + self.known[w[len(core) :]]) for w, core in ended.items())

    def _learn_together(self, words: list[str]) -> bool:
        """Encode words of letters in one call; false if the tokenizer cut any of them in two, or
        has no tokens of its own for the ends of words."""
        found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        cuts = [0, *(4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()]
        if len(cuts) != len(words) + 1 or cuts[-1] != 4 * len(ids):
            return False
        ids = ids.tobytes()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))
        return True


@cache
def words_of(path: str) -> Words:
    return Words(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each row of ``docs(doc_id, text)`` as token ids
    with an end mark, cut only where longer than ``capacity``. ids are little-endian 32-bit
    integers. A null text counts as empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = words_of(tokenizer), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for first, last in groups(texts):
                rows = []
                for place, ids in enumerate(words.ids(texts[first:last]), first):
                    ids += end
                    for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((place, i, at // 4, len(part) // 4, part))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.assign(doc_id=doc_ids[out["doc_id"]])
        # The process may go on to other work, which needs the memory.
        words.known = {}

    return docs.select("doc_id", "text").mapInPandas(cut, _PIECES.format(docs.schema["doc_id"].dataType.simpleString()))


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, into the fullest bin that has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = n = 0  # bit r of rooms: some bin has room for r
    for item in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, n = capacity, n, n + 1
        bins[item], offsets[item] = bin_, capacity - room
        with_room[room - length].append(bin_)
        rooms |= 1 << (room - length)
    return bins, offsets


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: each row's place in a sequence of at most
    ``capacity``, by its column ``length``. Rows keep all columns; repeated rows are packed
    each, and an empty table gives an empty result. Packs when called."""
    scratch = Scratch(items.sparkSession, "packing")
    stored = scratch.write(items.select(F.struct("*").alias("item"), "length", F.monotonically_increasing_id().alias("row")), "items")
    leaves = max(1, -(-stored.count() // LEAF_PIECES))

    def leaf(part: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(part["length"].to_numpy(), capacity)
        node = int(part["node"].iloc[0])
        return part.drop(columns="node").assign(bin=(node << 32) + bins, offset=offsets)

    places = stored.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(leaves)).alias("node")).groupBy("node").applyInPandas(
        leaf, "row long, length long, bin long, offset long"
    )
    placed = scratch.write(places, "placed")
    # Underfull sequences: where each one (bin) now lies, in a sequence (target) of its node.
    open_ = placed.groupBy("bin").agg(F.sum("length").alias("fill")).where(F.col("fill") < NEARLY_FULL * capacity).select(
        "bin", F.shiftright("bin", 32).alias("node"), F.col("bin").alias("target"), F.lit(0).cast("long").alias("shift"), "fill"
    )
    moves, level = None, 0
    while leaves > 1:
        leaves = -(-leaves // FAN_IN)
        level += 1
        merged = scratch.write(
            open_.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("node").applyInPandas(
                lambda part: merge(part, capacity), "bin long, node long, target long, shift long, fill long, ends boolean"
            ),
            f"level-{level}",
        )
        ended = merged.where("ends") if leaves > 1 else merged
        moves = ended if moves is None else moves.unionByName(ended)
        open_ = merged.where("not ends").drop("ends")
    if moves is None:
        ends = placed.select("row", F.col("bin").alias("sequence_id"), "offset")
    else:
        ends = placed.join(moves.select("bin", "target", "shift"), "bin", "left").select(
            "row", F.coalesce("target", "bin").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
        )
    return stored.select("row", "item").join(ends, "row").select("item.*", "sequence_id", "offset")


def merge(part: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack a node's underfull sequences into each other; ``ends`` marks those that stay."""
    whole = part.groupby("target", sort=True)["fill"].sum()
    bins, offsets = best_fit(whole.to_numpy(), capacity)
    names = whole.index.to_numpy()[np.unique(bins, return_index=True)[1]]
    fills = np.bincount(bins, whole.to_numpy()).astype(np.int64)
    emptiest = np.zeros(len(fills), bool)
    emptiest[np.argsort(fills, kind="stable")[:PASSED_ON]] = True
    ends = ~emptiest | (fills >= NEARLY_FULL * capacity)
    at = whole.index.get_indexer(part["target"])
    return part.assign(target=names[bins[at]], shift=part["shift"] + offsets[at], ends=ends[bins[at]])


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents of ``folder`` into sequences of 4096 tokens, and give the CRC-32 of
    each piece's ids. The tokenizer file is ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names, unless given."""
    packed = pack(pieces(read(spark, folder, "documents"), tokenizer or default_tokenizer()))
    return packed.select(*[F.crc32(c).alias("ids_crc32") if c == "ids" else c for c in packed.columns])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
