"""Article recommendations based on each reader's category affinity and recent article popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join
from starhouse.operators.timeline import Timeline
from starhouse.plans.clearances import with_reader_level
from starhouse.plans.star import StarSchema, open_star_schema
from starhouse.session import leaves_only_its_result, materialized
from starhouse.sources.exports import Source
from starhouse.sources.tables import ARTICLES, SECURITY_ROLES, VIEW_LOG

DECAY_DAYS = 7  # Age at which a read's popularity weight has decayed to one quarter
UNREAD_POPULARITY = 1e-9  # Baseline popularity, so articles with no reads can be recommended but rank last
GENERAL_INTEREST = (
    5  # Weight of the global popularity prior, as a pseudo-count of articles read
)

_ALL_ARTICLES_SEGMENT = (
    -1
)  # Sentinel id for the global segment; all other segments are category ids
_RANKS_PER_ROW = 4096


def _build_reading_history(star: StarSchema) -> DataFrame:
    """Return one row per article and reader (null if anonymous) with the time-decayed ``weight`` of its reads.

    Age is measured from the latest export date, so an incorrect clock cannot shift the reference date.
    """
    reference_date = star.source[VIEW_LOG].agg(F.max("export_date")).first()[0]
    age_days = F.datediff(
        F.lit(reference_date).cast("date"),
        F.expr("least(CAST(viewed_at AS date), export_date)"),
    )
    # Decimal sums are order-independent, which keeps tie-breaking between articles deterministic.
    weight = F.pow(DECAY_DAYS / (DECAY_DAYS + F.greatest(age_days, F.lit(0))), 2).cast(
        "decimal(8, 7)"
    )
    reads = star.unchecked_reads("article_id", "reader_id", "viewed_at", "export_date")
    return star.with_article(
        reads.groupBy("article_id", "reader_id").agg(F.sum(weight).alias("weight")),
        "category_id",
    )


def _explode_segments(df: DataFrame) -> DataFrame:
    """Explode each row into two segments (the ``shelf`` column): its category and the global segment."""
    return df.withColumn(
        "shelf", F.explode(F.array("category_id", F.lit(_ALL_ARTICLES_SEGMENT)))
    )


def _build_candidate_articles(source: Source, history: DataFrame) -> DataFrame:
    """Return one row per published article and segment, with the article's ``popularity``."""
    weights = history.groupBy("article_id").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    published = (
        source[ARTICLES]
        .where("published_at IS NOT NULL")
        .join(weights, "article_id", "left")
    )
    popularity = (F.zeroifnull("weight") + UNREAD_POPULARITY).alias("popularity")
    return _explode_segments(
        materialized(
            published.select("article_id", "category_id", "security_level", popularity)
        )
    )


def _rank_by_popularity(source: Source, articles: DataFrame) -> DataFrame:
    """Rank the accessible articles by popularity per segment and reader level, as a zero-based ``place``."""
    # Safe to collect: the number of levels is bounded by the size of the role table.
    levels = {
        0,
        *(
            level
            for (level,) in source[SECURITY_ROLES].select("security_level").collect()
        ),
    }
    accessible = (
        articles.withColumn("reader_level", F.explode(F.lit(sorted(levels))))
        .where("security_level <= reader_level")
        .withColumn("obscurity", -F.col("popularity"))
    )
    ranking = Timeline(
        accessible, ["shelf", "reader_level"], ["obscurity", "article_id"]
    )
    # Materialize because Spark estimates an exploded table at the size of its input and might broadcast it.
    return materialized(
        ranking.sum_before(accessible, place=F.lit(1)).drop(
            "obscurity", "security_level"
        )
    )


def _compute_reader_affinities(
    read_articles: DataFrame, articles: DataFrame
) -> DataFrame:
    """Compute the number of ``articles`` read and the affinity (``appeal``) per reader and segment.

    An article's score is this affinity multiplied by its popularity.
    """

    def global_value(column: str) -> Column:
        reader_window = Window.partitionBy(
            "reader_id"
        )  # Partitions are small: one row per category
        return F.max(
            F.when(F.col("shelf") == _ALL_ARTICLES_SEGMENT, F.col(column))
        ).over(reader_window)

    read_counts = (
        _explode_segments(read_articles)
        .groupBy("reader_id", "shelf")
        .agg(F.count("*").alias("articles"))
    )
    segment_totals = articles.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_popularity")
    )
    category_interest = F.expr(
        f"if(shelf = {_ALL_ARTICLES_SEGMENT}, 0, articles / shelf_popularity)"
    )
    affinity = (
        category_interest + GENERAL_INTEREST / global_value("shelf_popularity")
    ) / (global_value("articles") + GENERAL_INTEREST)
    return lookup_join(read_counts, segment_totals, "shelf").select(
        "reader_id", "shelf", "articles", affinity.alias("appeal")
    )


def _explode_candidate_ranks(affinities: DataFrame, top: int) -> DataFrame:
    """Generate one row per segment rank that could hold one of the reader's top unread articles."""
    max_rank = f"articles + {top} - 1"
    return (
        affinities.withColumn(
            "first", F.expr(f"explode(sequence(0, {max_rank}, {_RANKS_PER_ROW}))")
        )
        .hint(
            "rebalance"
        )  # Spread a heavy reader's rank ranges across tasks before exploding them to avoid skew
        .withColumn(
            "place",
            F.expr(
                f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {max_rank})))"
            ),
        )
    )


@leaves_only_its_result
def recommend_articles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, top: int = 5
) -> DataFrame:
    """Return the top unread, published articles that each signed-in reader is cleared to access.

    ``score`` is the probability that the reader reads the article next, assuming they choose a segment
    by its frequency in their history and then an article by its recent popularity. Unknown readers
    have clearance level 0.

    This avoids a cross join of readers and articles. Each segment is ranked once per clearance level.
    If a reader has read n of its articles, their best unread ones are within the first n + ``top``
    ranks, so the result is exact and the cost is proportional to the size of the reading history.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    history = materialized(_build_reading_history(star))
    read_articles = history.where("reader_id IS NOT NULL").select(
        "reader_id", "article_id", "category_id"
    )
    articles = _build_candidate_articles(star.source, history)
    ranks = _explode_candidate_ranks(
        with_reader_level(
            star.source, _compute_reader_affinities(read_articles, articles)
        ),
        top,
    )
    candidates = lookup_join(
        ranks,
        _rank_by_popularity(star.source, articles),
        ["place", "shelf", "reader_level"],
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "article_id")
    return (
        candidates.selectExpr(*read_articles.columns, "appeal * popularity AS score")
        .unionByName(read_articles, allowMissingColumns=True)
        .groupBy(F.col("reader_id").alias("user_id"), "article_id", "category_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("unread"),
        )
        .where("unread")
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("rank_no"),
            "article_id",
            "category_id",
            "score",
        )
        .where(F.col("rank_no") <= top)
    )
