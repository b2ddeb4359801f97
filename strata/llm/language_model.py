"""Code length of documents by prediction by partial matching.

Every byte of a text is predicted from the bytes before it.  The longest context
that the training texts know predicts first; where the byte is new after it, the
model escapes to the next shorter context and leaves out the bytes already
excluded.  Contexts run across word borders and are counted as often as they
stand in the training texts.

A chance depends only on a gram: up to ``ORDER`` bytes of context and the byte
after them.  Grams are counted over the whole corpus and stay in tables.
Documents are packed in bags, so that every distinct gram and word of a bag is
looked up once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import body, filled_id, real_id, stored
from strata.llm.text_arrays import chunks, split_words

ORDER = 5
DISCOUNT = 0.5  # what every known byte of a context gives up for new ones
BAG_LETTERS = 20_000_000
START = b"\n" * ORDER  # context of the first byte; no word has this byte
BYTE, LEVEL = np.uint64(8), np.uint64(8 * ORDER + 8)
WORD = np.uint64(1 << 63)  # marks keys of words, so that they are negative as signed numbers


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")  # merges runs that are sorted already
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class ByteTrie:
    """Counts of bytes after contexts of up to ``ORDER`` bytes, sorted by context.

    ``keys`` are order, context and next byte in one number.  For each context:
    its ``total`` and number of ``distinct`` next bytes, and ``excluded``, the
    count that these bytes have in the context one byte shorter.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = summed(keys, counts)
        self.contexts, first, self.distinct = np.unique(self.keys >> BYTE, return_index=True, return_counts=True)
        self.total = np.add.reduceat(self.counts, first) if len(first) else first
        order = self.keys >> LEVEL
        above = np.where(order > 0, self.count(at_order(self.keys, np.maximum(order, np.uint64(1)) - np.uint64(1))), 0)
        self.excluded = np.add.reduceat(above, first) if len(first) else first

    def count(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        return np.where(self.keys[at] == keys, self.counts[at], 0) if len(self.keys) else np.zeros(len(keys), dtype=np.int64)

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of the chance of each gram's last byte after the others."""
        log, open_ = np.zeros(len(grams)), np.ones(len(grams), dtype=bool)
        total_out, distinct_out = np.zeros(len(grams)), np.zeros(len(grams))
        for order in range(ORDER, -1, -1):
            key = at_order(grams, np.uint64(order))
            node = np.minimum(np.searchsorted(self.contexts, key >> BYTE), max(0, len(self.contexts) - 1))
            here = open_ & (self.contexts[node] == key >> BYTE) if len(self.contexts) else np.zeros(len(grams), dtype=bool)
            if not here.any():
                continue
            count, total, kinds = self.count(key), self.total[node] - total_out, self.distinct[node] - distinct_out
            hit, miss = here & (count > 0), here & (count == 0) & (total > 0)
            log[hit] += np.log((count[hit] - DISCOUNT) / total[hit])
            log[miss] += np.log(DISCOUNT * kinds[miss] / total[miss])
            open_ &= ~hit
            total_out, distinct_out = np.where(here, self.excluded[node], total_out), np.where(here, self.distinct[node], distinct_out)
        log[open_] -= np.log(np.maximum(1, 256 - distinct_out[open_]))
        return log


def at_order(grams: np.ndarray, order: np.ndarray | np.uint64) -> np.ndarray:
    """Keys of the grams with their context cut to its last ``order`` bytes."""
    kept = (np.uint64(1) << BYTE * (order + np.uint64(1))) - np.uint64(1)
    return order << LEVEL | grams & kept


def plain(text: bytes) -> bytes:
    """The words in lower case (A-Z), with one space between them."""
    return b" ".join(text.lower().split())


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte and end of plain texts, and where each text begins."""
    data = START + (b"\n" + START).join(texts) + b"\n"
    lengths = np.array([len(t) + 1 for t in texts])
    first = np.cumsum(lengths) - lengths
    windows = np.ndarray(len(data) - ORDER, dtype=">u8", buffer=data + bytes(8), strides=(1,))
    place = np.arange(int(lengths.sum())) + ORDER * np.repeat(np.arange(len(texts)), lengths)
    return windows[place].astype(np.uint64) >> np.uint64(64 - 8 * (ORDER + 1)), first


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word, and how many words each text has."""
    words = split_words(texts)
    return words.hashes | WORD, np.diff(words.bounds)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The documents of a task in bags of ``BAG_LETTERS`` letters or somewhat more; the last may hold fewer."""
    held, letters = [], 0
    for batch in batches:
        length = batch["body"].str.len()
        for _, part in batch.groupby(length.cumsum() // BAG_LETTERS, sort=False):
            held.append(part)
            letters += length[part.index].sum()
            if letters >= BAG_LETTERS:
                yield pd.concat(held)
                held, letters = [], 0
    if held:
        yield pd.concat(held)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each bag of documents: its compressed texts, and its keys with their counts in texts to learn from."""
    task = TaskContext.get().partitionId()
    for number, bag in enumerate(_bags(batches)):
        runs, learned = [], bag["learned"].to_numpy(dtype=bool)
        keys, train = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        at_doc = 0
        for run in chunks(bag["body"]):
            texts = [plain(text) for text in run]
            (grams, first), (words, sizes) = text_grams(texts), _word_keys(texts)
            used = learned[at_doc:at_doc + len(run)]
            at_doc += len(run)
            lengths = np.diff(np.append(first, len(grams)))
            for found, learn in ((grams, np.repeat(used, lengths)), (words, np.repeat(used, sizes))):
                seen, counts = np.unique(found[learn], return_counts=True)
                other = np.unique(found[~learn])
                keys, train = summed(np.concatenate([keys, seen, other]), np.concatenate([train, counts, np.zeros(len(other), dtype=np.int64)]))
            runs.append(zlib.compress(b"\n".join(texts), 1))
        yield pd.DataFrame({
            "bag": [task << 32 | number], "ids": [bag["doc_id"].to_numpy()], "learned": [learned],
            "runs": [runs], "keys": [keys.view(np.int64)], "train": [train],
        })


_BAG = "bag long, ids array<long>, learned array<boolean>, runs array<binary>, keys array<long>, train array<long>"


def _gram_chances(counts: DataFrame) -> DataFrame:
    """Natural logarithm of the chance of every gram, by key.

    Grams that share the two bytes before the last are predicted together: all
    their contexts of two and more bytes are there.  Shorter contexts, of which
    there are never more than 257, come along with their counts.
    """
    pair = F.col("key").bitwiseAND(0xFFFF)
    short = counts.where("n > 0").groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).toPandas()
    pairs, pair_counts = short["pair"].to_numpy(dtype=np.uint64), short["n"].to_numpy(dtype=np.int64)

    def predict(group: pd.DataFrame) -> pd.DataFrame:
        grams, n = group["key"].to_numpy(dtype=np.int64).view(np.uint64), group["n"].to_numpy(dtype=np.int64)
        seen = n > 0
        orders = [np.uint64(order) for order in range(2, ORDER + 1)]
        near = pairs >> BYTE == grams[0] >> BYTE & np.uint64(255)
        keys = [at_order(pairs, np.uint64(0)), at_order(pairs[near], np.uint64(1)), *(at_order(grams[seen], order) for order in orders)]
        trie = ByteTrie(np.concatenate(keys), np.concatenate([pair_counts, pair_counts[near], *(n[seen] for _ in orders)]))
        short_values = trie.log_chances(grams).astype(np.float32)  # single precision takes less room on disk
        return pd.DataFrame({"key": group["key"], "value": short_values.astype(float)})
    return counts.groupBy(F.shiftright("key", 8).bitwiseAND(0xFFFF)).applyInPandas(predict, "key long, value double")


def code_lengths(docs: DataFrame, learned: Column) -> DataFrame:
    """log10 probability of every whole text, by a model of the texts that ``learned`` marks.

    A text is its words in lower case (A-Z) with one space between them, then
    one end.  Returns doc_id, learned, n_tokens (words and the end), n_known,
    train_tokens, base_score and score.  ``score`` sums the chances of all bytes
    and the end.  ``base_score`` adds one to every count of single words.  Null
    text counts as empty, which leaves the end alone.  Without a text to learn
    from, all bytes and the end are equally likely.  An empty table gives no rows.
    """
    bags = stored(docs.select(filled_id(), body().alias("body"), F.coalesce(learned, F.lit(False)).alias("learned")).mapInPandas(_pack, _BAG), "text-bags")
    entries = bags.select(F.col("bag").alias("holder"), F.explode(F.arrays_zip("keys", "train")).alias("entry")).select(
        "holder", F.col("entry.keys").alias("key"), F.col("entry.train").alias("n"))
    counts = stored(entries.groupBy("key").agg(F.sum("n").alias("n")), "key-counts")
    words, grams = counts.where("key < 0"), counts.where("key >= 0")
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = bags.select(F.explode("learned").alias("x")).where("x").count()
    tokens, types = n + ends, v + (ends > 0)
    values = stored(words.select("key", F.col("n").cast("double").alias("value")).unionByName(_gram_chances(grams)), "key-values")
    looked_up = entries.select("holder", "key").join(values, "key")

    def score(bag: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        row = next(bag.itertuples(index=False))
        keys = known["key"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(keys)
        keys, values = keys[order], known["value"].to_numpy(dtype=float)[order]

        def look_up(wanted: np.ndarray) -> np.ndarray:
            found, place = np.unique(wanted, return_inverse=True)
            return values[np.searchsorted(keys, found)][place]
        scores, bases, sizes, hits = [], [], [], []
        base = lambda count: np.log10((count + 1) / (tokens + types + 1))
        for run in row.runs:
            texts = zlib.decompress(run).split(b"\n")
            (found, first), (words, size) = text_grams(texts), _word_keys(texts)
            count, doc = look_up(words), np.repeat(np.arange(len(texts)), size)
            scores.append(np.add.reduceat(look_up(found), first) / np.log(10))
            bases.append(np.bincount(doc, weights=base(count), minlength=len(texts)) + base(ends))
            hits.append(np.bincount(doc, weights=count > 0, minlength=len(texts)).astype(np.int64) + (ends > 0))
            sizes.append(size + 1)
        return pd.DataFrame({
            "doc_id": row.ids, "learned": row.learned,
            "n_tokens": np.concatenate(sizes), "n_known": np.concatenate(hits), "train_tokens": tokens,
            "base_score": np.concatenate(bases), "score": np.concatenate(scores),
        })
    return bags.drop("keys", "train").groupBy("bag").cogroup(looked_up.groupBy("holder")).applyInPandas(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumn("doc_id", real_id())
