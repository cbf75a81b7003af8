"""Quality rules judged per host.

Every document is measured against a set of rules. Two of them are firm: a
document that is too short, or that mostly repeats itself, is dropped wherever
it comes from. The others are only hints on a single document (a price list has
many symbols, a poem has short lines), so they count only where the whole host
shows the fault: the documents' failures are summed per host, each rate is
shrunk towards the rate of all hosts with a beta prior fitted to the hosts
themselves, and a rule is enforced on the hosts that fail it clearly more often
than all documents do. A document that breaks no rule is never dropped, whatever
its host.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.native_text import WHITE_SPACE, strip, words
from tripledger.llm.storage import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Standard deviations by which a host's shrunk failure rate must exceed the mean before its documents have to keep a rule.
CLEARLY_WORSE = 2.0

#: Bounds of the prior's weight, in documents.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 10_000.0


def _hints() -> dict[str, Column]:
    """Rules that count by host: true where a document fails."""
    n = F.col("n_words")
    return {
        "symbols": F.col("n_symbols") * 10 > n,
        "word_length": (F.col("word_chars") < 3 * n) | (F.col("word_chars") > 12 * n),
        "repeated_lines": F.col("n_dup_lines") * 10 > 3 * F.col("n_text_lines"),
    }


def measure(docs: DataFrame, host: str, text: str, carry: list[str]) -> DataFrame:
    """One row per document: ``row`` (the columns in ``carry``), ``host`` and the measures.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once in the document, the first occurrence included.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                     F.col(host).cast("string").alias("host"), body.alias("body"))
    df = df.select("row", "host", "body", words(F.col("body")).alias("w"),
                   F.filter(F.split("body", "\n"), lambda x: strip(x) != "").alias("lines"))
    df = df.select(
        "row", "host", "w", F.size("w").cast("long").alias("n_words"),
        F.length(F.translate("body", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_text_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    numbers = [c for c in df.columns if c != "w"]
    windows = F.transform(
        F.sequence(F.lit(0), F.size("w") - 3),
        lambda i: F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("at")))
    df = df.select(*numbers, F.when(F.size("w") > 3, F.sort_array(windows)).alias("s"))
    twice = F.filter("s", lambda x, i: (x["h"] == F.get("s", i - 1)["h"]) | (x["h"] == F.get("s", i + 1)["h"]))
    df = df.select(*numbers, F.sort_array(F.transform(twice, lambda x: x["at"])).alias("at"))
    covered = F.transform("at", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - x, F.lit(3))))
    return df.select(*numbers, F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0)).alias("n_repeat_words"))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per host: for each hint, its shrunk failure rate and whether it is enforced.

    The prior is beta(m * s, (1 - m) * s): m is the failure rate of all
    documents, s follows from how much the hosts' own rates differ.
    """
    hints = _hints()
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        *[F.count_if(failed).alias(f"{name}_failed") for name, failed in hints.items()])
    prior = hosts.agg(*[x for name in hints for x in (
        (F.sum(f"{name}_failed") / F.sum("n_docs")).alias(f"{name}_mean"),
        F.var_pop(F.col(f"{name}_failed") / F.col("n_docs")).alias(f"{name}_var"))]).first()
    for name in hints:
        mean, var = prior[f"{name}_mean"] or 0.0, prior[f"{name}_var"] or 0.0
        weight = mean * (1 - mean) / var - 1 if var else MOST_WEIGHT
        weight = min(max(weight, LEAST_WEIGHT), MOST_WEIGHT)
        rate = (F.col(f"{name}_failed") + mean * weight) / (F.col("n_docs") + weight)
        doubt = F.sqrt(rate * (1 - rate) / (F.col("n_docs") + weight + 1))
        hosts = hosts.withColumn(f"{name}_rate", rate).withColumn(f"{name}_enforced", rate - CLEARLY_WORSE * doubt > mean)
    return hosts


def judge(docs: DataFrame, host: str = "source", text: str = "text",
          carry: list[str] | None = None) -> DataFrame:
    """Measure every document and decide which to keep.

    Returns ``row`` (a struct of the ``carry`` columns, by default all), the
    measures, ``base_failed`` and ``kept``. A null text has no words and fails
    the firm rules; documents without a host form one host; repeated rows are
    judged one by one; an empty table gives an empty result.
    """
    measured = stored(measure(docs, host, text, docs.columns if carry is None else carry), "host-rules")
    verdicts = stored(host_verdicts(measured), "host-verdicts").withColumnRenamed("host", "judged_host")
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    broken = reduce(lambda a, b: a | b, (F.col(f"{name}_enforced") & failed for name, failed in _hints().items()))
    return joined.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & ~broken).alias("kept"))
