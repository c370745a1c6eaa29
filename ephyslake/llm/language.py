"""Probability of texts under a unigram model of subword pieces, beside a smoothed word model.

The piece inventory is an existing vocabulary; its weights are learned from the training texts. A
word's probability sums over all its segmentations into pieces, by a forward pass in log space over
words of equal length together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ephyslake.llm.lattice import BLANK, Vocabulary, best_pieces, log_likelihoods
from ephyslake.llm.shingles import distinct_words, portions
from ephyslake.llm.tables import stored
from ephyslake.session import ship_package

#: Added to every word's count, and to every piece's.
SMOOTHING = 0.1
#: Words at most whose counts every task gets; rarer words are joined.
COMMON_WORDS = 300_000
#: Characters of texts whose words are counted together.
PORTION = 16_000_000


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the column text: key (its hash), word and count."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[part] for whole in batches for part in portions(whole["text"], PORTION)):
            words, hashes, _, _, counts = distinct_words(batch["text"])
            yield pd.DataFrame({"key": hashes.view("i8"), "word": pd.Series(words, dtype=object), "count": counts})

    return docs.select("text").mapInPandas(count, "key long, word string, count long").groupBy("key", "word").agg(F.sum("count").alias("count"))


def count_pieces(words: DataFrame, model: bytes) -> np.ndarray:
    """How often each piece of the vocabulary occurs in the best segmentations of counted words."""
    shared = words.sparkSession.sparkContext.broadcast(model)
    size = Vocabulary.from_model(model).size

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary.from_model(shared.value)
        totals = np.zeros(size)
        for batch in batches:
            ids, begins = best_pieces([BLANK + word for word in batch["word"]], vocabulary)
            totals += np.bincount(ids, np.repeat(batch["count"], np.diff(begins)), size)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"piece": used, "count": totals[used].astype("i8")})

    found = words.select("word", "count").mapInPandas(count, "piece int, count long").groupBy("piece").agg(F.sum("count").alias("count")).toPandas()
    return np.bincount(found["piece"].to_numpy("i8"), found["count"].to_numpy("f8"), size)


def _common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the most frequent words, COMMON_WORDS at most; words with equal counts stay together."""
    size = F.floor(8 * F.log2("count")).cast("int")
    kinds = sorted(words.groupBy(size.alias("size")).count().collect(), reverse=True)
    total, least = 0, None
    for kind, number in kinds:
        total += number
        if total > COMMON_WORDS:
            break
        least = kind
    if least is None:
        return np.array([], "i8"), np.array([], "i8")
    common = words.filter(size >= least).select("key", "count").toPandas().sort_values("key")
    return common["key"].to_numpy("i8"), common["count"].to_numpy("i8")


def score_documents(docs: DataFrame, training: Column, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under both models.

    Returns the key, held_out (the row isn't marked by ``training``), n_tokens (words and one end),
    n_known (tokens that training texts have), train_tokens, base_score (smoothed word model) and
    score (piece model). Words are lower-cased from A to Z. A null text counts as an empty one, which
    is the end alone. Without any training text, all tokens are unknown and pieces equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marked = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), (~F.coalesce(training, F.lit(False))).alias("held_out"))
    words = stored(count_words(marked.filter("NOT held_out")))
    ends = marked.filter("NOT held_out").count()
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    below = np.log10(tokens + SMOOTHING * (distinct + 1))

    # One weight for each piece of the vocabulary, the end taking the place of the unknown piece.
    weights = count_pieces(words, model) + SMOOTHING
    weights[0] = ends + SMOOTHING
    log_weights = np.log(weights / weights.sum())
    shared = spark.sparkContext.broadcast((model, log_weights, *_common_words(words)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model_file, weights, keys, counts = shared.value
        vocabulary = Vocabulary.from_model(model_file)
        row = TaskContext.get().partitionId() << 33
        for batch in (whole[part] for whole in batches for part in portions(whole["text"], PORTION)):
            distinct, hashes, begins, places, _ = distinct_words(batch["text"])
            likely = log_likelihoods([BLANK + word for word in distinct], vocabulary, weights)
            at = np.minimum(np.searchsorted(keys, hashes.view("i8")), max(0, len(keys) - 1))
            common = keys[at] == hashes.view("i8") if len(keys) else np.zeros(len(hashes), bool)
            base = np.log10(counts[at] + SMOOTHING) - below if len(keys) else np.zeros(len(hashes))
            rows = []
            for start, end in zip(begins[:-1], begins[1:], strict=True):
                own = places[start:end]
                known = common[own]
                rows.append((end - start + 1, known.sum(), base[own[known]].sum(), likely[own].sum() + weights[0], hashes[own[~known]].view("i8")))
            scored = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "rare"])
            scored["score"] /= np.log(10)
            yield scored.assign(row=np.arange(row, row + len(batch)), doc=batch["doc"].to_numpy(), held_out=batch["held_out"].to_numpy())
            row += len(batch)

    kind = docs.schema[key].dataType.simpleString()
    scored = stored(marked.mapInPandas(score, f"row long, doc {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>"))
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "count"), "key", "left").groupBy("row")
        .agg(F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING) - float(below)).alias("more"))
    )
    end = float(np.log10(ends + SMOOTHING) - below)
    return scored.join(rare, "row", "left").select(
        F.col("doc").alias(key), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0)) + end).alias("base_score"), "score",
    )
