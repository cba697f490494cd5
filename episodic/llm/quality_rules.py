"""Quality rules: robust multivariate outliers among documents' text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.common import GAP, SPACES, let, null_safe, read_table, stored

VECTOR = ["x0", "x1", "x2", "x3", "x4"]
# Median of the chi-square distribution with len(VECTOR) degrees of freedom.
CHI2_MEDIAN = 4.351
# Least variance of a statistic; keeps one that is constant in a group from rejecting any change.
FLOOR = 0.0025


def text_statistics(text: Column) -> Column:
    """Counts over the whole text as a struct.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in a run of three that the text holds at
    least twice) and ``n_marks`` (capitals and punctuation).

    To find repeated runs without leaving the row, each run's hash is shifted to
    make room for its position, the numbers are sorted, and equal neighbours
    are repeats.  Null texts count as empty.
    """
    whole = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    shift = lambda x, bits: F.call_function("shiftleft", x, bits)
    hash_of = lambda x, bits: F.call_function("shiftright", x, bits)

    def places(a: Column, b: Column, bits: Column) -> Column:
        at = lambda x: (x - shift(hash_of(x, bits), bits)).cast("int")
        return F.when(hash_of(a, bits) == hash_of(b, bits), F.array(at(a), at(b)))

    def repeated(words: Column, n: Column, bits: Column) -> Column:
        runs = F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), lambda i: shift(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long"))))
        starts = let(runs, lambda r: F.flatten(F.filter(
            F.zip_with(r, F.slice(r, 2, F.size(r)), lambda a, b: places(a, b, bits)), lambda x: x.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def of_words(words: Column) -> Column:
        n = F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words))
        return let(n, lambda n: F.struct(
            n.cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.when(n > 3, let(F.length(F.bin(n)), lambda bits: repeated(words, n, bits))).otherwise(0)
            .cast("long").alias("n_repeat_words")))

    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return F.struct(
        let(F.split(trimmed, GAP), of_words).alias("words"),
        F.regexp_count(trimmed, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(trimmed, F.lit(r"[\p{Lu}\p{P}\p{S}]")).cast("long").alias("n_marks"))


def _vector(s: Column) -> list[Column]:
    """The transformed statistics the outlier test looks at.

    Roots make rare symbols and marks stand out; the square makes repeated words
    count only near the share that the base rule forbids, as a heading printed
    twice in a short text is no fault.
    """
    words, chars = s["words"]["n_words"], s["words"]["word_chars"]
    share = lambda x, of: F.sqrt(x / F.greatest(of, F.lit(1)))
    return [F.log(chars / F.greatest(words, F.lit(1))), share(s["n_symbols"], chars), share(s["n_marks"], chars),
            s["n_dup_lines"] / F.greatest(words, F.lit(1)),
            F.pow(s["words"]["n_repeat_words"] / F.greatest(words, F.lit(1)), F.lit(2))]


def _moments() -> list[Column]:
    """Count, means and mean products of the vector: all that a covariance needs."""
    return [F.count("*").alias("n"), *[F.avg(x).alias(f"m_{x}") for x in VECTOR],
            *[F.avg(F.col(x) * F.col(y)).alias(f"m_{x}_{y}") for i, x in enumerate(VECTOR) for y in VECTOR[:i + 1]]]


def _factored(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Means, the Cholesky factor of the covariance as columns ``l_row_column`` and its log-determinant."""
    d = moments
    for i, x in enumerate(VECTOR):
        for j, y in enumerate(VECTOR[:i + 1]):
            rest = F.col(f"m_{x}_{y}") - F.col(f"m_{x}") * F.col(f"m_{y}") + (FLOOR if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            d = d.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    factor = [f"l_{i}_{j}" for i in range(len(VECTOR)) for j in range(i + 1)]
    return d.select(*keys, "n", *[f"m_{x}" for x in VECTOR], *factor,
                    sum(F.log(f"l_{i}_{i}") for i in range(len(VECTOR))).alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution."""
    solved: list[Column] = []
    for i, x in enumerate(VECTOR):
        rest = F.col(x) - F.col(f"m_{x}")
        for k, y in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{k}") * y
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum(y * y for y in solved)


def fit_envelopes(vectors: DataFrame, keep: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant mean and covariance of each ``group``.

    Two starts per group: all its rows, and the rows nearest to the
    coordinatewise medians.  Each concentration step keeps the ``keep`` share of
    rows with the smallest Mahalanobis distance and estimates again, which never
    raises the determinant; the start that ends lower wins.  The covariance is
    scaled so that the median distance is that of normal data.  Only sums and
    quantile sketches are shuffled, whatever a group's size.
    """
    # tables of one or two rows per group are stored: the planner then knows their size and need not shuffle the vectors to join them
    medians = stored(vectors.groupBy("group").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"c_{x}") for x in VECTOR]))
    away = sum(F.abs(F.col(x) - F.col(f"c_{x}")) for x in VECTOR)
    near = vectors.join(medians, "group").withColumn("away", away)
    half = stored(near.groupBy("group").agg(F.percentile_approx("away", 0.5, 1000).alias("half")))
    core = near.join(half, "group").where("away <= half").select("group", F.lit(1).alias("start"), *VECTOR)
    keys = ["group", "start"]
    fits = stored(_factored(
        vectors.select("group", F.lit(0).alias("start"), *VECTOR).unionByName(core).groupBy(*keys).agg(*_moments()), keys))
    for _ in range(steps):
        at = vectors.join(fits, "group").select(*keys, *VECTOR, _distance().alias("distance"))
        reach = stored(at.groupBy(*keys).agg(F.percentile_approx("distance", keep, 1000).alias("reach")))
        fits = stored(_factored(
            at.join(reach, keys).where("distance <= reach").groupBy(*keys).agg(*_moments()), keys))
    values = [c for c in fits.columns if c != "group"]
    best = stored(fits.groupBy("group").agg(F.min(F.struct("log_det", *[c for c in values if c != "log_det"])).alias("fit"))
                       .select("group", "fit.*"))
    spread = vectors.join(best, "group").groupBy("group").agg(
        (F.percentile_approx(_distance(), 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    return stored(best.join(spread, "group").withColumn("scale", F.greatest("scale", F.lit(1.0))))


def with_statistics(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` plus ``stats`` (see :func:`text_statistics`)."""
    return docs.withColumn("stats", text_statistics(F.col("text")))


def judge_documents(docs: DataFrame, cutoff: float = 30.0, least_rows: int = 200) -> DataFrame:
    """All columns of ``docs`` plus ``rules``: a struct of ``base_failed``, ``distance`` and ``kept``.

    ``docs`` has ``lang``, ``source`` and ``stats``; as it is read several
    times, pass a stored table.  A document fails the base rules with fewer than
    50 words, or if over half of its words repeat in runs of three.  The others
    are compared with their language and source: a squared robust distance over
    ``cutoff`` rejects.  Groups with fewer than ``least_rows`` such documents are
    compared with their whole language, and languages with fewer with all
    documents, so that a few rows are never their own measure.

    Null and empty texts fail the base rules.  Null languages and sources are
    groups of their own.  Repeated rows get equal verdicts.  An empty table gives
    an empty result.
    """
    n, repeats = F.col("stats.words.n_words"), F.col("stats.words.n_repeat_words")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), null_safe("lang").alias("lang_key"),
                       null_safe("source").alias("source_key"), ((n < 50) | (100 * repeats > 50 * n)).alias("base_failed"),
                       *[x.alias(name) for name, x in zip(VECTOR, _vector(F.col("stats")))])
    # the small tables are stored, so the planner knows their size and may broadcast them
    sizes = stored(rows.where("not base_failed").groupBy("lang_key", "source_key").agg(F.count("*").alias("n")))
    langs = sizes.groupBy("lang_key").agg(F.sum("n").alias("n_lang"), (F.min("n") < least_rows).alias("small_source"))
    small_lang = langs.agg((F.min("n_lang") < least_rows).alias("small_lang"))
    own, lang, every = F.to_json(F.struct("lang_key", "source_key")), F.to_json(F.struct("lang_key")), F.lit("{}")
    large, large_lang = F.col("n") >= least_rows, F.col("n_lang") >= least_rows
    groups = stored(sizes.join(langs, "lang_key").crossJoin(small_lang).select(
        "lang_key", "source_key", F.when(large, own).when(large_lang, lang).otherwise(every).alias("group"),
        F.array_compact(F.array(F.when(large, own), F.when(large_lang & F.col("small_source"), lang), F.when(F.col("small_lang"), every)))
        .alias("measures")))
    rows = rows.join(groups, ["lang_key", "source_key"], "left")
    fits = fit_envelopes(stored(rows.where("not base_failed").select(F.explode("measures").alias("group"), *VECTOR)))
    far = F.when(~F.col("base_failed"), _distance() / F.col("scale"))
    return rows.join(fits, "group", "left").select("doc.*", F.struct(
        "base_failed", far.alias("distance"),
        (~F.col("base_failed") & (F.coalesce(far, F.lit(0.0)) <= cutoff)).alias("kept")).alias("rules"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the rules' verdict for every document of ``documents``."""
    docs = with_statistics(read_table(spark, data_dir, "documents"))
    s = F.col("stats")
    return judge_documents(stored(docs.select("doc_id", "lang", "source", "stats"))).select(
        "doc_id", s["words"]["n_words"].alias("n_words"), s["words"]["word_chars"].alias("word_chars"),
        s["n_symbols"].alias("n_symbols"), s["n_dup_lines"].alias("n_dup_lines"),
        s["words"]["n_repeat_words"].alias("n_repeat_words"), "rules.base_failed", "rules.kept", "rules.distance")
