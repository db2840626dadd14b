"""Quality rules: robust multivariate outliers among documents.

Every document gets a vector of text statistics. For each language and source
the minimum-covariance-determinant (MCD) estimate finds the centre and spread
of the most compact half of the documents, so junk cannot widen the spread that
judges it. Documents far from that centre by Mahalanobis distance are rejected.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.llm.common import let, words_of
from barlab.session import materialize

#: The transformed statistics, and the spread that each has by chance in any clean text.
FEATURES = {"word_length": 0.15, "symbols": 0.12, "duplicate_lines": 0.15, "repeated_words": 0.15}
#: Squared distance beyond which a document is rejected: the 0.988 quantile of chi-square, 4 degrees of freedom.
CUTOFF = 12.8
#: How much smaller the covariance of the inner half of normal rows is than that of all, for 4 statistics.
INNER_HALF = 2.11
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""
    def joined(left: Column, right: Column, ahead: int) -> Column:
        """Hashes each element of ``left`` with the one ``ahead`` places on in ``right``."""
        return F.zip_with(left, F.slice(right, ahead + 1, F.size(right)), lambda x, y: F.xxhash64(x, y))

    def windows(one: Column) -> Column:
        two = joined(one, one, 1)
        return let(two, lambda t: F.slice(joined(joined(t, t, 2), one, 4), 1, F.size(one) - WINDOW + 1))

    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), windows)

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            again = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        return F.aggregate(
            let(ordered, starts),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(counted)


def text_statistics(text: Column) -> Column:
    """A struct of counts of one text; a null text counts as one without words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word, and those
    equal to an earlier one), ``n_repeat_words`` (words in five-word windows
    found at least twice).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    return let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda s: F.struct(
        s["w"]["n_words"].alias("n_words"), s["w"]["word_chars"].alias("word_chars"), symbols.alias("n_symbols"),
        s["l"]["n_lines"].alias("n_lines"), s["l"]["n_dup_lines"].alias("n_dup_lines"),
        s["w"]["n_repeat_words"].alias("n_repeat_words"),
    ))


def base_failed(s: Column) -> Column:
    """Plain limits that come first: too few words, or too many of them repeated."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def features(s: Column) -> list[Column]:
    """The statistics, transformed towards a normal shape, in the order of ``FEATURES``."""
    words = F.greatest(s["n_words"], F.lit(1)).cast("double")
    return [
        F.log(F.greatest(s["word_chars"], F.lit(1)) / words),
        F.sqrt(s["n_symbols"] / words),
        F.sqrt(s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))),
        F.sqrt(s["n_repeat_words"] / words),
    ]


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and inverse Cholesky factor of the covariance of ``_x`` per group and start, over rows with ``_inner``."""
    p = range(len(FEATURES))
    pairs = [(i, j) for i in p for j in range(i + 1)]
    sums = ["count(*) AS n"] + [f"sum(_x[{i}]) AS s{i}" for i in p] + [f"sum(_x[{i}] * _x[{j}]) AS s{i}{j}" for i, j in pairs]
    steps = [f"s{i} / n AS m{i}" for i in p]
    for i, floor in zip(p, FEATURES.values(), strict=True):
        for j in range(i + 1):  # the factor l, row by row
            rest = f"s{i}{j} / n - m{i} * m{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
            steps.append(f"({rest}) / l{j}{j} AS l{i}{j}" if j < i else f"sqrt(greatest({rest}, 0D) + {floor * floor}D) AS l{i}{i}")
        for j in range(i):  # its inverse v
            steps.append(f"-({' + '.join(f'l{i}{k} * v{k}{j}' for k in range(j, i))}) / l{i}{i} AS v{i}{j}")
        steps.append(f"1 / l{i}{i} AS v{i}{i}")
    return (
        rows.filter("_inner").groupBy("_group", "_start").agg(*map(F.expr, sums)).selectExpr("*", *steps)
        .selectExpr(
            "_group", "_start", f"array({', '.join(f'm{i}' for i in p)}) AS _mean",
            f"array({', '.join(f'v{i}{j}' for i, j in pairs)}) AS _inverse", f"{' * '.join(f'l{i}{i}' for i in p)} AS _spread")
    )


def _distance(x: str) -> Column:
    """Squared Mahalanobis distance of the vector column ``x`` from ``_mean``."""
    terms = [
        " + ".join(f"_inverse[{i * (i + 1) // 2 + j}] * ({x}[{j}] - _mean[{j}])" for j in range(i + 1))
        for i in range(len(FEATURES))
    ]
    return F.expr(" + ".join(f"pow({t}, 2)" for t in terms))


def _groups(rows: DataFrame, lang: str, source: str, smallest: int) -> DataFrame:
    """For each language and source, the groups it belongs to and the first large enough of them, which judges it.

    ``_all`` holds the pair itself, its language and all documents; ``_group`` is the judge.
    """
    sizes = rows.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(F.count("*").alias("n"))
    per_lang = sizes.groupBy(F.col("_lang").alias("_l")).agg(F.sum("n").alias("in_lang"))
    none = F.lit(None).cast("string")
    levels = [(2, F.col("_lang"), F.col("_source")), (1, F.col("_lang"), none), (0, none, none)]
    levels = F.array(*[F.struct(F.lit(n).alias("level"), a.alias("_lang"), b.alias("_source")) for n, a, b in levels])
    judge = F.when(F.col("n") >= smallest, 0).when(F.col("in_lang") >= smallest, 1).otherwise(2)
    return sizes.join(per_lang, F.col("_lang").eqNullSafe(F.col("_l"))).select(
        "_lang", "_source", levels.alias("_all"), F.get(levels, judge).alias("_group"))


def reject_outliers(
    docs: DataFrame, stats: str = "stats", lang: str = "lang", source: str = "source",
    steps: int = 3, smallest: int = 50, cutoff: float = CUTOFF,
) -> DataFrame:
    """Adds ``distance`` (squared, robust) and ``kept`` to documents that carry ``text_statistics`` in ``stats``.

    The estimate starts twice, from the rows nearest to the group's medians and
    from the half with the fewest symbols and repeats, takes ``steps``
    concentration steps (estimate, then keep the half of the rows that lie
    nearest) and keeps the start with the smaller determinant. Each spread has
    the floor in ``FEATURES``, so a statistic that is almost always zero rejects
    no text for a trifle. Pairs of language and source with fewer than
    ``smallest`` documents are judged by all documents of their language, and
    small languages by all of the table. Null languages and sources are values of their own. Documents
    that fail the plain limits are not kept and take no part in the estimates.
    An empty table gives an empty result. Columns ``distance``, ``kept`` and
    names starting with ``_`` that the documents had are replaced.
    """
    docs = docs.drop("distance", "kept", *[c for c in docs.columns if c.startswith("_")])
    docs = materialize(docs, "quality")
    s = F.col(stats)
    groups = materialize(_groups(docs.filter(~base_failed(s)), lang, source, smallest), "quality-groups")
    matched = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    members = groups.select("_lang", "_source", F.explode("_all").alias("_group")).join(
        groups.select("_group").distinct(), "_group", "left_semi")
    x = F.array(*features(s))
    rows = materialize(
        docs.filter(~base_failed(s)).select(lang, source, x.alias("_x")).join(materialize(members, "quality-members"), matched)
        .select("_group", "_x", F.explode(F.array(F.lit(0), F.lit(1))).alias("_start")), "quality-vectors")
    p = range(len(FEATURES))
    medians = materialize(rows.filter("_start = 0").groupBy("_group").agg(
        F.expr(f"array({', '.join(f'percentile_approx(_x[{i}], 0.5)' for i in p)}) AS _middle")), "quality-medians")
    near = " + ".join(f"pow((_x[{i}] - _middle[{i}]) / {v}D, 2)" for i, v in zip(p, FEATURES.values(), strict=True))
    plain = " + ".join(f"_x[{i}]" for i in p[1:])
    placed = rows.join(medians, "_group").withColumn("_d", F.expr(f"CASE WHEN _start = 0 THEN {near} ELSE {plain} END"))
    for step in range(steps + 1):
        halves = materialize(
            placed.groupBy("_group", "_start").agg(F.expr("percentile_approx(_d, 0.5, 1000) AS _half")), f"quality-halves-{step}")
        inner = placed.join(halves, ["_group", "_start"]).withColumn("_inner", F.expr("_d <= _half"))
        found = materialize(_estimate(inner), f"quality-step-{step}")
        placed = rows.join(found, ["_group", "_start"]).withColumn("_d", _distance("_x"))
    best = found.groupBy("_group").agg(F.expr("min_by(struct(_mean, _inverse), struct(_spread, _start)) AS b"))
    judges = materialize(
        groups.join(best, "_group").select("_lang", "_source", "b._mean", "b._inverse"), "quality-judges")
    return (
        docs.withColumn("_x", x).join(judges, matched, "left")
        .withColumn("distance", _distance("_x") / INNER_HALF)
        .withColumn("kept", ~base_failed(s) & (F.coalesce(F.col("distance"), F.lit(0.0)) <= cutoff))
        .drop("_lang", "_source", "_mean", "_inverse", "_x")
    )
