"""Score documents by how well a small network predicts each of their words from the words on both sides."""

from __future__ import annotations

from collections import Counter
from itertools import chain, compress, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import BLOCKS, arrow_map, merged_blocks, stored, texts_of

#: The network tells apart `GROUPS` groups of as many tokens: a frequent word is a token by itself, the rest share tokens by
#: their ends and length. Within a shared token, a word is as likely as its share of the counts of all words there.
GROUPS = 32
FREQUENT, TOKENS = 768, GROUPS * GROUPS
#: At most so many words, the most frequent ones, have their counts at hand in every task; only those of others are looked up.
USUAL = 1 << 16
#: Places of the words that a prediction sees, from the predicted one, and the width of the network.
CONTEXT, WIDTH = (-2, -1, 1, 2), 16
BATCH, RATE = 4096, 0.15
#: Words that a task counts before it passes their counts on, and words of text that it handles at a time.
COUNTED, CHUNK_WORDS = 400_000, 400_000
#: How often a word counts that isn't among the counted ones: less than any that is.
UNSEEN = 0.5

SHAPES = {
    "words": (len(CONTEXT), TOKENS + 1, WIDTH),
    "group": (WIDTH + 1, GROUPS),
    "member": (GROUPS, WIDTH + 1, GROUPS),
}


def initial() -> dict[str, np.ndarray]:
    draw = np.random.default_rng(11)
    return {name: (draw.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in SHAPES.items()}


class Vocabulary(NamedTuple):
    """All words of a table of documents; only `counts` grows with the table."""

    frequent: dict[bytes, int]  #: tokens of the words that have one by themselves
    usual: dict[bytes, float]  #: logarithms of the counts of the most frequent words
    shared: np.ndarray  #: for each token, the logarithm of the count of all its words; 0 if it is a single word
    counts: DataFrame  #: `word` and `n` of every word


def shared_tokens(words: list[bytes]) -> list[int]:
    return [FREQUENT + (w[0] * 31 + w[-1] * 7 + len(w) * 101) % (TOKENS - FREQUENT) for w in words]


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """At most `most` words, all more frequent than the others. Words of about equal frequency are taken or left together.

    No task or driver holds more rows than that: the numbers of words by order of magnitude tell where to stop.
    """
    magnitude = F.floor(F.log2("n") * 8)
    sizes = sorted(map(tuple, counts.groupBy(magnitude.alias("magnitude")).count().collect()), reverse=True)
    totals = np.cumsum([n for _, n in sizes])
    taken = [size for (size, _), total in zip(sizes, totals, strict=True) if total <= most]
    return counts.where(magnitude >= taken[-1]) if taken else counts.where("false")


def count_words(docs: DataFrame) -> Vocabulary:
    """The words of all documents. Frequent ones are numbered by falling count; of equal counts, the smaller word first."""

    def count(batches):
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in texts_of(batch.column(0)):
                counts.update(text.split())
                if len(counts) > COUNTED:
                    yield {"word": list(counts), "n": list(counts.values())}
                    counts.clear()
        yield {"word": list(counts), "n": list(counts.values())}

    parts = arrow_map(docs.select("text"), count, "word binary, n long")
    counts = stored(parts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    frequent = {bytes(row["word"]): k for k, row in enumerate(counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect())}
    usual = {bytes(row["word"]): float(np.log(row["n"])) for row in most_frequent(counts, USUAL).collect()}

    def add_up(batches):
        sums = np.zeros(TOKENS, np.int64)
        for batch in batches:
            rows = zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True)
            rare = [(word, n) for word, n in rows if word not in frequent]
            np.add.at(sums, shared_tokens([word for word, _ in rare]), [n for _, n in rare])
        yield {"block": [0], "data": [sums.tobytes()]}

    sums = dict(merged_blocks(arrow_map(counts, add_up, BLOCKS), np.add, np.int64)).get(0, np.zeros(TOKENS, np.int64))
    return Vocabulary(frequent, usual, np.where(np.arange(TOKENS) < FREQUENT, 0, np.log(sums + UNSEEN)), counts)


class Texts:
    """Word numbers of many texts in one array, with padding between them."""

    def __init__(self, texts: list[bytes], known: dict[bytes, int]):
        pad = max(map(abs, CONTEXT))
        words = [t.split() for t in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        found = map(known.get, chain.from_iterable(words), repeat(-1))
        flat = np.fromiter(found, np.int64, self.sizes.sum())
        self.rare = [w for w, k in zip(chain.from_iterable(words), flat.tolist()) if k < 0]
        flat[flat < 0] = shared_tokens(self.rare)
        self.at = np.arange(len(flat)) + pad * (1 + np.repeat(np.arange(len(texts)), self.sizes))
        self.tokens = np.full(len(flat) + pad * (len(texts) + 1), TOKENS, np.uint16)  # numbers of 16 bits are sorted fast
        self.tokens[self.at] = flat


def text_chunks(texts: list[bytes], known: dict[bytes, int]):
    first, size = 0, 0
    for k, text in enumerate(texts, 1):
        size += len(text) // 6 + 1
        if size >= CHUNK_WORDS or k == len(texts):
            yield Texts(texts[first:k], known)
            first, size = k, 0


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares of exponentials; the limits keep them and their sum within the range of 32-bit numbers."""
    x = np.exp(np.clip(x, -80, 80, out=x), out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


def predict(net: dict[str, np.ndarray], tokens: np.ndarray, at: np.ndarray, gradient: bool = False):
    """The log-probability of the token at each place, given its neighbours; with `gradient`, also that of the sum."""
    truth = tokens[at]
    order = np.argsort(truth, kind="stable")  # tokens of a group side by side
    at, truth = at[order], truth[order]
    around = [tokens[at + k] for k in CONTEXT]
    hidden = np.ones((len(at), WIDTH + 1), np.float32)
    hidden[:, :-1] = np.tanh(sum(net["words"][k][seen] for k, seen in enumerate(around)))
    group, member, rows = truth // GROUPS, truth % GROUPS, np.arange(len(at))
    cuts = np.searchsorted(group, np.arange(GROUPS + 1))
    p = _softmax(hidden @ net["group"])
    q = np.empty_like(p)
    for g in np.unique(group):
        part = slice(cuts[g], cuts[g + 1])
        q[part] = _softmax(hidden[part] @ net["member"][g])
    score = np.empty(len(at), np.float64)
    score[order] = np.log(np.maximum(p[rows, group], 1e-30)) + np.log(np.maximum(q[rows, member], 1e-30))
    if not gradient:
        return score
    p, q = -p, -q
    p[rows, group] += 1
    q[rows, member] += 1
    back, slopes = p @ net["group"].T, {"group": hidden.T @ p, "member": np.zeros(SHAPES["member"], np.float32), "words": np.zeros(SHAPES["words"], np.float32)}
    for g in np.unique(group):
        part = slice(cuts[g], cuts[g + 1])
        slopes["member"][g] = hidden[part].T @ q[part]
        back[part] += q[part] @ net["member"][g].T
    back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
    for k, seen in enumerate(around):
        by_word = np.argsort(seen, kind="stable")
        starts = np.flatnonzero(np.diff(seen[by_word], prepend=-1))
        slopes["words"][k][seen[by_word[starts]]] = np.add.reduceat(back[by_word], starts)
    return score, slopes


def train(docs: DataFrame, words: Vocabulary) -> dict[str, np.ndarray]:
    """A network trained on every word of all documents.

    Each partition starts from the same network and goes through its texts once, in batches of words drawn across many
    texts. The networks are then averaged, each weighted by its number of words.
    """
    known = words.frequent

    def learn(batches):
        net, words = initial(), 0
        past = {name: np.full(shape, 1e-3, np.float32) for name, shape in SHAPES.items()}
        for batch in batches:
            for texts in text_chunks(texts_of(batch.column(0)), known):
                places = np.random.default_rng(len(texts.at)).permutation(texts.at)
                words += len(places)
                for first in range(0, len(places), BATCH):
                    at = places[first : first + BATCH]
                    for name, slope in predict(net, texts.tokens, at, True)[1].items():
                        slope /= len(at)
                        past[name] += slope**2
                        net[name] += RATE * slope / np.sqrt(past[name])
        flat = np.concatenate([net[name].ravel() for name in SHAPES] + [np.ones(1)]) * float(words)
        if words:
            yield {"block": list(range(0, len(flat), 8192)), "data": [flat[k : k + 8192].tobytes() for k in range(0, len(flat), 8192)]}

    parts = dict(merged_blocks(arrow_map(docs.select("text"), learn, BLOCKS), np.add, np.float64))
    if not parts:
        return initial()
    flat = np.concatenate([parts[k] for k in sorted(parts)])
    flat, net, first = flat[:-1] / flat[-1], {}, 0
    for name, shape in SHAPES.items():
        net[name] = flat[first : first + int(np.prod(shape))].reshape(shape).astype(np.float32)
        first += int(np.prod(shape))
    return net


def score(docs: DataFrame, words: Vocabulary, net: dict[str, np.ndarray], columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """The `columns` of `docs` as the struct `doc`, with `n_words`, `log_likelihood` and `mean_log_likelihood`.

    The log-likelihood is the sum of the log-probabilities of all words, each given the two words before and behind it:
    the network's for the word's token, and for the word its share of that token. A word that `words` lacks has the share
    of half an occurrence. A null or empty text has 0 words, the sum 0 and a null mean. Rows are scored one by one,
    whatever else the table holds. Only the column `text` plays a part.

    Texts are scored in parts. A part lists once each word whose count isn't at hand, to be joined to the counts; its
    documents refer to the words by their place in that list.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words.frequent, words.usual, words.shared, net))
    docs = docs.select(F.struct(*columns).alias("doc"), "text")

    def run(batches):
        (known, usual, outside, net), part = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            first = 0
            for texts in text_chunks(texts_of(batch.column("text")), known):
                places = (texts.at[k : k + BATCH] for k in range(0, len(texts.at), BATCH))
                scores = np.concatenate([np.zeros(1), *(predict(net, texts.tokens, at) - outside[texts.tokens[at]] for at in places)])
                ends, n, listed = texts.sizes.cumsum(), len(texts.sizes), {}
                log_counts = np.fromiter(map(usual.get, texts.rare, repeat(np.nan)), np.float64, len(texts.rare))
                rare_at, unknown = np.flatnonzero(texts.tokens[texts.at] >= FREQUENT), np.isnan(log_counts)
                scores[rare_at + 1] += np.where(unknown, 0, log_counts)
                scores = scores.cumsum()
                rare = np.array([listed.setdefault(w, len(listed)) for w in compress(texts.rare, unknown.tolist())], np.uint32)
                rare_ends = np.searchsorted(rare_at[unknown], np.append(0, ends)).tolist()
                yield {
                    "doc": batch.column("doc").slice(first, n),
                    "n_words": texts.sizes,
                    "log_likelihood": scores[ends] - scores[ends - texts.sizes],
                    "part": [part] * n,
                    "rare": [rare[a:b].tobytes() for a, b in zip(rare_ends, rare_ends[1:])],
                    "listed": [list(listed)] + [None] * (n - 1),
                }
                first, part = first + n, part + 1

    doc = f"doc {docs.schema['doc'].dataType.simpleString()}, n_words long, log_likelihood double"
    scored = stored(arrow_map(docs, run, f"{doc}, part long, rare binary, listed array<binary>"), "scored-texts")
    listed = scored.select(F.col("part").alias("of"), F.posexplode("listed").alias("place", "word"))
    log_count = F.coalesce(F.log("n"), F.lit(float(np.log(UNSEEN)))).alias("log_count")
    counted = listed.join(words.counts, "word", "left").select("of", "place", log_count)

    def add_counts(rows: pa.Table, counted: pa.Table) -> pa.Table:
        logs = np.zeros(len(counted))
        logs[counted["place"].to_numpy()] = counted["log_count"].to_numpy()
        rare = rows["rare"].to_pylist()
        owner = np.repeat(np.arange(len(rare)), [len(x) // 4 for x in rare])
        total = rows["log_likelihood"].to_numpy() + np.bincount(owner, logs[np.frombuffer(b"".join(rare), np.uint32)], len(rare))
        mean = [t / k if k else None for t, k in zip(total.tolist(), rows["n_words"].to_pylist(), strict=True)]
        return pa.table({"doc": rows["doc"], "n_words": rows["n_words"], "log_likelihood": total, "mean_log_likelihood": pa.array(mean, pa.float64())})

    return scored.drop("listed").groupBy("part").cogroup(counted.groupBy("of")).applyInArrow(add_counts, f"{doc}, mean_log_likelihood double")
