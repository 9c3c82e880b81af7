"""Collocation mining: find frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.numeric import integer_divide
from kickcast.llm.corpus import materialize
from kickcast.llm.frequent_phrases import MiningSettings, count_frequent_phrases
from kickcast.session import get_task_count

MAX_PHRASES_PER_LANGUAGE = 2000
SCORE_SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    max_per_language: int = MAX_PHRASES_PER_LANGUAGE,
    settings: MiningSettings = MiningSettings(),
    subsumption_percent: int = 100,
) -> DataFrame:
    """Return the top :func:`score_phrases` rows per language across all ``docs``, with a one-based ``rank``.

    Score ties are broken by descending count, then by phrase in UTF-8 byte order.
    See :func:`count_frequent_phrases` for how edge cases in the input are handled.
    """
    scored = score_phrases(count_frequent_phrases(docs, settings), subsumption_percent)
    sort_order = F.desc("score"), F.desc("count"), "phrase"
    # Take the top phrases per salted partition first, so that no task sorts an entire language.
    for partition_keys in (
        [
            "lang",
            F.pmod(F.xxhash64("phrase"), F.lit(get_task_count(docs.sparkSession))),
        ],
        ["lang"],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*sort_order)
        )
        scored = scored.withColumn("rank", rank.cast("long")).where(
            F.col("rank") <= max_per_language
        )
    return scored


def score_phrases(counts: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from :func:`count_frequent_phrases` by its lowest-scoring split.

    A split's ``score`` is its lift in thousandths, floored exactly: the phrase's ``count`` divided by the count
    expected from ``left_count``, ``right_count`` and the language's ``n_total`` words. Ties go to the first split.
    A phrase is dropped if a longer phrase containing it has at least ``subsumption_percent`` percent of its count.
    """

    def alias_counts(phrase_alias: str, count_alias: str) -> DataFrame:
        return counts.select(
            "lang",
            F.col("phrase").alias(phrase_alias),
            F.col("count").alias(count_alias),
        )

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(19, 0)")

    def take_words(n_words: Column) -> Column:
        return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)

    score = integer_divide(
        to_decimal("count") * to_decimal("n_total") * SCORE_SCALE,
        to_decimal("left_count") * to_decimal("right_count"),
    )
    splits = materialize(
        counts.where(F.col("n_words") > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
        .withColumns(
            {
                "left": take_words(F.col("cut")),
                "right": take_words(F.col("cut") - F.col("n_words")),
            }
        )
        .join(alias_counts("left", "left_count"), ["lang", "left"])
        .join(alias_counts("right", "right_count"), ["lang", "right"])
        .join(
            counts.where(F.col("n_words") == 0).select(
                "lang", F.col("count").alias("n_total")
            ),
            "lang",
        )
        .withColumn("score", score),
        "phrase-cuts",
    )
    # Extending a phrase never raises its count, so checking one-word extensions suffices, and the splits cover those.
    subsumed_parts = [
        F.when(
            100 * F.col("count") >= subsumption_percent * F.col(f"{side}_count"),
            F.col(side),
        )
        for side in ("left", "right")
    ]
    subsumed = splits.select(
        "lang", F.explode(F.array_compact(F.array(*subsumed_parts))).alias("phrase")
    )
    min_score_split = F.min(
        F.struct("score", "cut", "left_count", "right_count")
    ).alias("weakest")
    scored = splits.groupBy("lang", "phrase", "count", "n_total").agg(min_score_split)
    filtered = scored.join(subsumed, ["lang", "phrase"], "left_anti")
    return filtered.select("lang", "phrase", "count", "n_total", "weakest.*")
