"""Quality rules: fixed limits, and documents whose statistics stand out in their language and source.

Everything is DataFrame functions.  Statistics are counted in one pass over the texts.  For each language
and source, the minimum covariance determinant method finds the half of the documents whose statistics lie
closest together, and their mean and covariance measure how far out any document is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import fresh_work_dir

SPACES = r"[\x20\x09-\x0D]"
TRIM = " \t\n\x0b\x0c\r"

# The statistics that documents are compared by, each with the least standard deviation that is taken for real.
# Short texts are drawn toward an ordinary text by a few words or lines, since their shares vary by chance.
STATISTICS = {
    "word_length": ("ln((word_chars + 250) / (n_words + 50))", 0.05),
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "dup_lines": ("n_dup_lines / (n_lines + 10)", 0.05),
    "repeats": ("n_repeat_words / (n_words + 50)", 0.05),
}
STEPS = 3  # concentration steps; the halves hardly change after two
HALF_SPREAD = 2.11  # a normal covariance in four dimensions over that of its inner half
LIMIT = 6.0  # standard deviations


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the array holds twice or more.

    Windows are sorted by a hash with the position below it; only those whose hashes meet are compared as text.
    """
    low = F.lit((1 << 32) - 1)

    def packed(w):
        code = lambda i: F.hash(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).cast("long")
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.shiftleft(code(i), 32).bitwiseOR(i)))

    def met(rows):
        same = lambda k: F.get(rows, k).bitwiseXOR(F.get(rows, k + 1)).between(0, low)
        pairs = F.filter(F.sequence(F.lit(0), F.size(rows) - 2), same)
        return F.array_distinct(F.flatten(F.transform(pairs, lambda k: F.array(F.get(rows, k), F.get(rows, k + 1)))))

    def texts(w, rows):
        window = lambda i: F.struct(F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("text"), i.alias("at"))
        return F.array_sort(F.transform(rows, lambda x: window(x.bitwiseAND(low).cast("int"))))

    def equal(rows):
        same = lambda x, k: F.coalesce(x["text"] == F.get(rows, k)["text"], F.lit(False))
        return F.sort_array(F.transform(F.filter(rows, lambda x, k: same(x, k + 1) | same(x, k - 1)), lambda x: x["at"]))

    def covered(at):
        return F.aggregate(F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3)))),
                           F.lit(0).cast("long"), lambda a, b: a + b)

    found = lambda w: _with(_with(packed(w), met), lambda rows: F.when(F.size(rows) == 0, F.lit(0).cast("long")).otherwise(
        _with(_with(texts(w, rows), equal), covered)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(found(words))


def text_statistics(text: Column) -> Column:
    """Counts over a whole text, as a struct; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES + "+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(TRIM)) != "")
    return _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words")))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of the statistics, for each language and source."""
    names = list(STATISTICS)
    out = rows.groupBy("lang", "source").agg(
        *(F.avg(a).alias(f"mean_{a}") for a in names),
        *(F.covar_pop(a, b).alias(f"c{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])))
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") * HALF_SPREAD + (STATISTICS[name][1] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"f{i}{k}") * F.col(f"f{j}{k}")
            out = out.withColumn(f"f{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"f{j}{j}"))
    return out.drop(*(f"c{i}{j}" for i in range(len(names)) for j in range(i + 1)))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with their Mahalanobis distance from the estimate of their language and source."""
    columns = rows.columns
    estimates = estimates.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    out = rows.join(estimates, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
    total = F.lit(0.0)
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"mean_{name}")
        for k in range(i):
            rest = rest - F.col(f"f{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", rest / F.col(f"f{i}{i}"))
        total = total + F.col(f"z{i}") * F.col(f"z{i}")
    return out.select(*columns, F.sqrt(total).alias("distance"))


def judge_quality(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Each document's counts and whether it stays.

    ``docs`` has ``text``, ``lang`` and ``source``; a null in one of the latter is a group of its own.  Returns ``row`` (a
    struct of the columns in ``keep``), the counts of ``text_statistics``, ``base_failed`` (fewer than 50 words, or more
    than half of them in repeated windows), ``distance`` and ``kept``: false where a limit failed or the distance
    is above ``LIMIT``.  Limits apply first, so documents that fail them don't shape the estimates; their distance
    is null.  Each row is judged by itself, even where ids or rows repeat.
    """
    spark = docs.sparkSession
    counted = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), "lang", "source", text_statistics(F.col("text")).alias("counts"))
    counted = counted.select("row", "lang", "source", "counts.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    path = fresh_work_dir(spark, "quality")
    counted.withColumns({name: F.expr(value) for name, (value, _) in STATISTICS.items()}).withColumn("base_failed", failed).write.parquet(path)
    counted = spark.read.parquet(path)

    rows = counted.filter(~F.col("base_failed")).select("lang", "source", *STATISTICS)
    groups = ["lang", "source"]
    middle = rows.groupBy(*groups).agg(*(F.percentile_approx(name, 0.5, 1000).alias(f"mean_{name}") for name in STATISTICS))
    for i, (name, (_, least)) in enumerate(STATISTICS.items()):
        middle = middle.withColumns({f"f{i}{j}": F.lit(least if i == j else 0.0) for j in range(i + 1)})
    estimates = middle  # the first half is the one around the medians
    for _ in range(STEPS):
        path = fresh_work_dir(spark, "quality")
        estimates.write.parquet(path)
        near = _distance(rows, spark.read.parquet(path))
        half = near.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        near = near.join(half, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
        estimates = _estimate(near.filter("distance <= half"))
    path = fresh_work_dir(spark, "quality")
    estimates.write.parquet(path)
    judged = _distance(counted.filter(~F.col("base_failed")), spark.read.parquet(path))
    judged = judged.unionByName(counted.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return judged.withColumn("kept", F.coalesce(F.col("distance") <= LIMIT, F.lit(False))).drop(*STATISTICS, *groups)
