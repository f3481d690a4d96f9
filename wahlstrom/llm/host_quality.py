"""Quality rules for texts, judged per document and per host.

Each document is measured and tested against a few rules. The share of failing documents of a host
is shrunk towards the other hosts with a beta prior fitted to all of them, so a small host is not
condemned for two bad pages. A host is dropped with all its documents if most of them fail, or if its
shrunk rate is clearly above that of a typical host.

All measures are expressions on the row. Only the counts of each host are shuffled, combined
map-side, so a host with a third of all documents is as cheap as any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.sources.files import read_table

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
MOST_SYMBOLS = 20  # percent of the characters in words
MOST_DUPLICATE_LINES = 50  # percent of the lines with a word
#: Hosts of which more than this share of documents fails, after shrinking, are dropped.
MOST_FAILING = 0.6
#: So are those at this many times the rate of the median host, if that is also so many deviations above it.
TIMES_TYPICAL = 2
DEVIATIONS = 3


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words inside windows of eight words that occur at least twice in
    the text. Windows are compared by hash. NULL texts have no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("__text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    hashes = F.transform(F.array_remove(F.split("__text", SPACE), ""), lambda word: F.xxhash64(word))
    split = docs.withColumn("__text", text).withColumn("__lines", lines).withColumn("__hashes", hashes)

    # With their places, sorted by hash: a window that equals a neighbour occurs at least twice.
    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get("__hashes", i + k) for k in range(WINDOW)])

    last = F.size("__hashes") - WINDOW
    windows = F.when(last > 0, F.transform(F.sequence(F.lit(0), last), window))
    hashed = split.withColumn("__windows", windows)
    several = F.size(F.array_distinct("__windows")) < F.size("__windows")
    sorted_windows = F.sort_array(F.transform("__windows", lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at"))))
    ordered = hashed.withColumn("__sorted", F.when(several, sorted_windows))

    def occurs_again(entry: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("__sorted", k - 1)["hash"])
        after = F.get("__sorted", k + 1)["hash"]
        return F.coalesce(entry["hash"] == before, F.lit(False)) | F.coalesce(entry["hash"] == after, F.lit(False))

    places = F.sort_array(F.transform(F.filter("__sorted", occurs_again), lambda entry: entry["at"]))
    repeated = ordered.withColumn("__places", places)
    own = F.transform(
        "__places", lambda at, k: F.least(F.coalesce(F.get("__places", k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))
    )
    covered = F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)
    measures = {
        "n_words": F.size("__hashes").cast("long"),
        "word_chars": F.length(F.translate("__text", SPACES, "")).cast("long"),
        "n_symbols": (F.length("__text") - F.length(F.translate("__text", SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
    }
    return repeated.select(*[c for c in docs.columns if c not in measures], *[value.alias(name) for name, value in measures.items()])


def base_failed() -> Column:
    """Too few words, or too many of them repeated."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def any_rule_failed() -> Column:
    """The base rules, too many symbols or too many duplicate lines."""
    rules = [
        base_failed(),
        100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("word_chars"),
        100 * F.col("n_dup_lines") > MOST_DUPLICATE_LINES * F.col("n_lines"),
    ]
    return reduce(Column.__or__, rules)


def host_rates(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """Per host: ``n_docs``, ``n_failed``, ``failing``, the failure rate under a beta prior, and ``dropped``.

    The prior has the mean of the rates of all hosts, and their variance beyond what chance adds to
    rates of so few documents. It counts as much as one document at least and an average host at most.

    The deviation joins two parts: the uncertainty of the host's own rate, and the spread of hosts,
    taken below the median so that many bad hosts do not hide each other. Rows without a host are
    left out.
    """
    hosts = (
        measured.where(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.sum(any_rule_failed().cast("long")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    over_hosts = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg("n_docs").alias("size"), F.avg(1 / F.col("n_docs")).alias("chance")
    ).first()
    mean, weight = over_hosts["mean"] or 0.0, over_hosts["size"] or 1.0
    if 0 < mean < 1 and (beyond := over_hosts["variance"] / (mean * (1 - mean)) - over_hosts["chance"]) > 0:
        weight = min(weight, max(1.0, (1 - over_hosts["chance"]) / beyond - 1))
    shrunk = hosts.withColumn("failing", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))
    low, typical = shrunk.agg(F.percentile_approx("failing", [0.16, 0.5])).first()[0] or (0.0, 0.0)
    own_variance = F.col("failing") * (1 - F.col("failing")) / (F.col("n_docs") + weight + 1)
    above = F.col("failing") - typical > DEVIATIONS * F.sqrt(own_variance + (typical - low) ** 2)
    clearly_above = above & (F.col("failing") > TIMES_TYPICAL * typical)
    return shrunk.withColumn("dropped", (F.col("failing") > MOST_FAILING) | clearly_above)


def judge_hosts(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with their measures, ``base_failed``, the host's ``failing`` rate and ``kept``.

    A document is kept if it passes all rules and its host is not dropped. One without a host is
    judged by the rules alone. Texts are read once; the measures are checkpointed.
    Columns already called like the results are replaced.
    """
    session.checkpoint_dir(docs.sparkSession)
    measured = measure_texts(docs.drop("failing", "base_failed", "kept"), text_col).drop(text_col).checkpoint()
    rates = host_rates(measured, host_col).select(F.col("host").alias("__host"), "failing", F.col("dropped").alias("__dropped"))
    return (
        measured.join(rates, F.col(host_col) == F.col("__host"), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~any_rule_failed() & ~F.coalesce("__dropped", F.lit(False)))
        .drop("__host", "__dropped")
    )


def run_host_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text", "source")
    return judge_hosts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failing"
    )
