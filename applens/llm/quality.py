"""Judge documents by statistics of their texts: fixed limits first, then boosted trees fitted to labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.boosting import Forest, fit
from applens.llm.common import arrow_map, doc_field, mix, run_hashes, slices, texts_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and how the score may change with it: +1 only upwards, -1 only downwards, 0 freely.
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "distinct_share": 0,
    "digit_share": 0,
    "upper_share": 0,
    "punctuation_share": 0,
    "words_per_line": 0,
}
SYMBOLS, DIGITS, UPPER, PUNCTUATION = b"#*$%&|<>", b"0123456789", bytes(range(65, 91)), b".,;:!?'\"()-"
#: Labelled documents that the trees are fitted to at most; those beyond are left out by a hash of their id.
MAX_LABELLED = 20_000
#: Share of good documents with labels that the score's threshold lets pass.
KEEP_GOOD = 0.995
#: Bytes of text that a task takes statistics of at a time, unless one text has more.
CHUNK_BYTES = 1 << 20


def repeated_words(words: list[list[bytes]], window: int = 5) -> np.ndarray:
    """For each text, how many words lie in a run of `window` words that occurs twice or more in that text."""
    sizes = np.array([len(w) for w in words], np.int64)
    hashes = np.fromiter((hash(x) for w in words for x in w), np.int64, sizes.sum()).view(np.uint64)
    runs = run_hashes(hashes, window)
    owner = np.repeat(np.arange(len(words)), sizes)
    inside = np.flatnonzero(owner[: len(runs)] == owner[window - 1 :]) if len(runs) else np.empty(0, np.int64)
    names = mix(runs[inside], owner[inside].astype(np.uint64))
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    twice = np.zeros(len(names) + 1, bool)
    twice[1:-1] |= same
    twice[:-2] |= same
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = inside[order[twice[:-1]]]
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.bincount(owner[edges.cumsum()[:-1] > 0], minlength=len(words))


def statistics(texts: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of every text, and its features as a row of a matrix."""
    words = [t.split() for t in texts]
    lines = [[x for x in t.split(b"\n") if x and not x.isspace()] for t in texts]
    of = lambda rows: np.fromiter(rows, np.int64, len(texts))
    without = lambda chars: of(len(t) - len(t.translate(None, chars)) for t in texts)
    n_words, n_lines = of(map(len, words)), of(map(len, lines))
    counts = {
        "n_words": n_words,
        "word_chars": of(len(b"".join(w).decode()) for w in words),
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": n_lines - of(len(set(x)) for x in lines),
        "n_repeat_words": repeated_words(words),
    }
    n, chars = np.maximum(n_words, 1), np.maximum(counts["word_chars"], 1)
    features = np.column_stack(
        [
            np.log1p(n_words),
            counts["word_chars"] / n,
            counts["n_symbols"] / chars,
            counts["n_dup_lines"] / np.maximum(n_lines, 1),
            counts["n_repeat_words"] / n,
            of(len(set(w)) for w in words) / n,
            without(DIGITS) / chars,
            without(UPPER) / chars,
            without(PUNCTUATION) / chars,
            n_words / np.maximum(n_lines, 1),
        ]
    )
    return counts, features


def text_slices(batches, texts):
    """Parts of the batches with about `CHUNK_BYTES` of text, as the words of all texts of a part are held at once."""
    for batch in batches:
        yield from slices(batch, pc.binary_length(texts(batch)), CHUNK_BYTES)


def passes_limits(counts: dict[str, np.ndarray]) -> np.ndarray:
    """At least 10 words, of which at most a fifth lie in repeated runs."""
    return (counts["n_words"] >= 10) & (100 * counts["n_repeat_words"] <= 20 * counts["n_words"])


def fit_labelled(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[Forest, float] | None:
    """Trees for the label `quality`, and the score from which a document passes; None without labels of both kinds.

    Only documents within the fixed limits count, since the trees judge no others. The threshold is taken on a fifth of
    them that the trees aren't fitted to, so that `KEEP_GOOD` of the good ones pass. It is never so high that a document
    fails which the trees hold for more likely good than bad.
    """
    picked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def measure(batches):
        for batch in text_slices(batches, lambda b: b.column("text")):
            counts, features = statistics(texts_of(batch.column("text")))
            fine = passes_limits(counts)
            yield {"doc_id": batch.column("doc_id").filter(fine), "quality": batch.column("quality").filter(fine), "features": list(features[fine])}

    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", F.col("quality").cast("double").alias("quality"))
    measured = arrow_map(known, measure, "doc_id long, quality double, features array<double>")
    # One row for each id, as rows may repeat it.
    rows = measured.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("features").alias("features")).toPandas().sort_values("doc_id")
    y = rows["quality"].to_numpy() > 0.5
    if len(set(y)) < 2:
        return None
    x = np.array(rows["features"].to_list())
    held = np.arange(len(x)) % 5 == 0
    if not (held & y).any() or len(set(y[~held])) < 2:
        held = np.ones(len(x), bool)
    fitted = ~held if not held.all() else held
    forest = fit(x[fitted], y[fitted].astype(float), np.array(list(FEATURES.values())))
    return forest, min(0.0, float(np.quantile(forest.score(x[held & y]), 1 - KEEP_GOOD, method="lower")))


def judge(docs: DataFrame, model: tuple[Forest, float] | None) -> DataFrame:
    """All columns of `docs` as the struct `doc`, the counts, `base_failed`, `score` and `kept` for each document.

    A document outside the fixed limits fails; any other is kept if its score reaches the model's threshold, or if there
    is no model (then the score is null). A null text counts as empty and so fails. Repeated rows are judged alike, and
    an empty table gives an empty result. Only the column `text` plays a part.
    """
    schema = f"doc {docs.schema.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, score double, kept boolean"

    def apply(batches):
        for batch in text_slices(batches, doc_field):
            doc = batch.column("doc")
            counts, features = statistics(texts_of(doc_field(batch)))
            fine = passes_limits(counts)
            score = model[0].score(features) if model else [None] * len(fine)
            yield {"doc": doc, **counts, "base_failed": ~fine, "score": score, "kept": fine & (score >= model[1]) if model else fine}

    return arrow_map(docs.select(F.struct("*").alias("doc")), apply, schema)
