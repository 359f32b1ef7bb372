"""Quality rules on documents and on the hosts they come from.

Each document is measured by column functions alone.  Rule failures are then counted by
host, the hosts' failure rates are shrunk towards a beta prior fitted to all hosts, and
the verdict on each host is joined back to its documents: a host that mostly delivers
failing documents loses the others too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.llm.columns import bind
from featurework.session import read_table, written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 50
#: Shares above which a document fails: repeated words of all words, symbols per word.
MAX_REPEATED, MAX_SYMBOLS = 0.5, 0.1
#: Shrunken share of failing documents above which a host is rejected as a whole.
MAX_HOST_FAILURES = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """Words within three-word windows that occur at least twice in the text.

    Windows are sorted by hash with their places, so that equal ones are neighbours; the
    places of repeated windows, in order, then tell how many words they cover.
    """
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def repeated(ordered: Column) -> Column:
        same = lambda w, k: F.coalesce(F.get(ordered, k)["hash"] == w["hash"], F.lit(False))
        found = F.filter(ordered, lambda w, k: same(w, k - 1) | same(w, k + 1))
        return F.sort_array(F.transform(found, lambda w: w["start"]))

    def covered(found: Column) -> Column:
        return F.aggregate(F.transform(found, lambda start, k: F.least(F.coalesce(
            F.get(found, k + 1) - start, F.lit(3)), F.lit(3))), F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(ordered, repeated), covered))

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(bind(windows, count))


def measure(text: Column) -> Column:
    """The measures of one text as a struct of longs; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    values = {
        "n_words": lambda words: F.size(words),
        "word_chars": lambda words: F.length(F.array_join(words, "")),
        "n_symbols": lambda _: F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": lambda _: bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words,
    }
    return bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                lambda words: F.struct(*[f(words).cast("long").alias(name) for name, f in values.items()]))


def base_failed(measures: str = "") -> Column:
    """Too few words, or more than half of them in repeated windows; ``measures`` is a prefix such as ``m.``."""
    words = F.col(f"{measures}n_words")
    return (words < MIN_WORDS) | (F.col(f"{measures}n_repeat_words") > MAX_REPEATED * words)


def failed(measures: str = "") -> Column:
    """Failure of the base rules or too many symbols for the number of words."""
    return base_failed(measures) | (F.col(f"{measures}n_symbols") > MAX_SYMBOLS * F.col(f"{measures}n_words"))


def host_verdicts(documents: DataFrame, host: str, failed: str) -> DataFrame:
    """Failure rate of each host, shrunk towards a beta prior, and whether to reject it.

    The prior has the mean of all documents; its weight follows from how much more the
    hosts' rates differ than chance alone explains (method of moments).  A host with few
    documents therefore stays near the mean.  Documents without a host count as one host.
    """
    hosts = documents.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failures").alias("failures"), F.count("*").alias("hosts"),
                      F.sum(F.col("n") * rate * rate).alias("squares")).first()
    n = total["n"] or 1
    mean = (total["failures"] or 0) / n
    chance = mean * (1 - mean)
    between = (total["squares"] or 0.0) / n - mean * mean - chance * total["hosts"] / n
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    shrunk = (F.col("failures") + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", "n", "failures", shrunk.alias("host_failures")).withColumn(
        "host_rejected", F.col("host_failures") > MAX_HOST_FAILURES)


def judge(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: key, measures, ``base_failed``, ``host_failures`` and ``kept``.

    A document is kept if it fails neither the base rules nor the symbol rule and its host
    is not rejected.  Null and empty texts have no words and fail.  Repeated rows are judged
    alike.  The measures are written once, as both the host rates and the result need them.
    """
    measured = documents.select(F.col(key), F.col(host).alias("_host"), measure(F.col(text)).alias("_m"))
    measured = measured.select(key, "_host", "_m.*").select("*", base_failed().alias("base_failed"), failed().alias("_failed"))
    measured = written(measured, "quality-measures")
    hosts = host_verdicts(measured, "_host", "_failed").select(
        F.col("host").alias("_name"), "host_failures", "host_rejected")
    return measured.join(hosts, F.col("_host").eqNullSafe(F.col("_name"))).select(
        key, *MEASURES, "base_failed", (~F.col("_failed") & ~F.col("host_rejected")).alias("kept"), "host_failures")


def keep_good(documents: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows that ``judge`` keeps, with their own columns.

    Texts are measured once for the host rates and once more for the rows, which is less work
    than joining the texts to their verdicts.
    """
    measured = documents.withColumn("_m", measure(F.col(text)))
    rejected = host_verdicts(measured.select(F.col(host).alias("_host"), failed("_m.").alias("_failed")), "_host", "_failed")
    rejected = written(rejected.where("host_rejected").select(F.col("host").alias("_name")), "rejected-hosts")
    kept = measured.where(~failed("_m.")).drop("_m")
    return kept.join(rejected, F.col(host).eqNullSafe(F.col("_name")), "left_anti")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    return judge(read_table(spark, root, "documents"))
