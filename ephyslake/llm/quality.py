"""Document quality rules kept as a ledger of bits.

Every rule is evaluated once per document. The ledger stores the measurements and one failure bit
per rule; policies are named sets of rules, applied later with a bit mask, so that a policy can be
changed, compared or dissected without reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, and tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Name of each rule, and the condition under which a document fails it. The position is the bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

#: Versioned policies: the rules that each rejects by.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols"),
    "v2": ("few_words", "repeated_windows", "symbols", "duplicate_lines", "word_length"),
}


def policy_mask(policy: str) -> int:
    """Bits of the rules that a policy rejects by."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _bind(value: Column, body) -> Column:
    """body(value) with value computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text, first ones included."""
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WINDOW))),
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        alike = lambda s, e, j: (F.get(s, j - 1)["h"] == e["h"]) | (F.get(s, j + 1)["h"] == e["h"])
        starts = _bind(
            placed,
            lambda s: F.sort_array(F.transform(F.filter(s, lambda e, j: F.coalesce(alike(s, e, j), F.lit(False))), lambda e: e["i"])),
        )
        steps = _bind(starts, lambda p: F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements of every whole text, added to the given rows.

    Adds n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (of these, lines equal to an earlier one) and
    n_repeat_words. A null text counts as an empty one; columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.withColumns({"_words": F.array_remove(F.split(whole, BLANKS), ""), "_lines": lines})
    return rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }).drop("_words", "_lines")


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The given rows with their measurements and failure_bits, one bit per rule of RULES.

    Write the ledger before filtering by it. Spark moves a filter below the measurements and would
    then take them anew for every rule.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure_texts(docs, text).withColumn("failure_bits", total.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failure_bits").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rule, failed (documents breaking it) and rescued (kept without it).

    Documents are first counted per combination of bits, so only those counts are shuffled.
    """
    bits = F.col("failure_bits").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.groupBy(bits.alias("bits")).count()
    names = list(RULES)
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy])))
    return (
        counts.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("rescued"),
        )
    )
