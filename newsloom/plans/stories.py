"""Jobs that find similar articles, cluster them into stories and summarise those stories."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsloom.operators import clustering, report, silhouette, similarity, stories
from newsloom.operators.clustering import DENSE, LOOSE, ClusteringConfig
from newsloom.operators.nouns import extract_nouns
from newsloom.operators.tfidf import drop_empty_nouns, tokenize
from newsloom.plans import inputs
from newsloom.sources.schemas import ARTICLE_KEY, SEARCH_KEY
from newsloom.sources.tables import read_articles, read_table


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(
        inputs.documents(spark, data_dir), "spec_id", col("seq").alias("id")
    )


def _clustered(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig, *keep: str
) -> DataFrame:
    documents = inputs.documents(spark, data_dir, *keep)
    return clustering.cluster_documents(documents, rule=rule)


def _members(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig, *keep: str
) -> DataFrame:
    return stories.cluster_members(_clustered(spark, data_dir, rule, *keep))


def cosine_neighbors(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Find all pairs of similar articles within each search by TF-IDF cosine similarity."""
    return similarity.similar_pairs(
        _tokens(spark, data_dir), SEARCH_KEY, min_similarity
    )


def approx_cosine_neighbors(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Approximate `cosine_neighbors` by looking up fewer terms per article.

    May miss a few pairs, but returns no false positives.
    """
    tokens = _tokens(spark, data_dir)
    return similarity.similar_pairs(
        tokens, SEARCH_KEY, min_similarity, approximate=True
    )


def similar_articles(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5, top: int = 5
) -> DataFrame:
    """Return each article's nearest neighbours within its search.

    Neighbours may fall below the similarity threshold used for story clustering.
    """
    matches = similarity.nearest_documents(
        _tokens(spark, data_dir), SEARCH_KEY, min_similarity, top
    )
    rank = col("match_rank").cast("int")
    ranked = matches.select("spec_id", "id", rank, "other_id", "similarity")
    return ranked.withColumnsRenamed({"id": "seq", "other_id": "other_seq"})


def story_clusters(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Cluster each search's articles into stories of two or more similar articles by default."""
    return _clustered(spark, data_dir, rule).drop("member_kind")


def dense_story_clusters(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = DENSE
) -> DataFrame:
    """Cluster articles into stories of six or more, labelling core, border and noise points."""
    return _clustered(spark, data_dir, rule)


def approx_story_clusters(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Cluster very large searches using fewer terms; this may split stories but not merge them."""
    return story_clusters(spark, data_dir, replace(rule, approximate=True))


def title_clusters(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Cluster extracted articles by title, which also works when summaries are missing."""
    headlines = extract_nouns(
        read_articles(spark, data_dir).select(*ARTICLE_KEY, "title"), "title"
    )
    clustered = clustering.cluster_documents(headlines, rule=rule)
    return clustered.drop("member_kind")


def cluster_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    distances_pct: tuple[int, ...] = (20, 30, 40),
    min_samples: tuple[int, ...] = (2, 6),
) -> DataFrame:
    """Compare clustering parameters for each search, reusing a single similarity join."""
    tokens = _tokens(spark, data_dir)
    eps_values = [pct / 100 for pct in distances_pct]
    return clustering.sweep_settings(
        tokens, SEARCH_KEY, eps_values, min_samples
    ).select(
        "spec_id",
        F.round(col("eps") * 100).cast("int").alias("distance_pct"),
        col("min_samples").cast("int"),
        *("n_clusters", "n_core", "n_border", "n_noise", "largest_cluster"),
    )


def cross_search_stories(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Cluster the whole archive so that a story found by multiple searches forms one cluster."""
    documents = drop_empty_nouns(read_table(spark, data_dir, "noun_docs"))
    return stories.cross_search_stories(documents, rule)


def cluster_digest(
    spark: SparkSession,
    data_dir: str,
    rule: ClusteringConfig = LOOSE,
    skip_first: bool = False,
) -> DataFrame:
    """List each story's headlines in crawl order; ``skip_first`` excludes story 0."""
    clustered = _clustered(spark, data_dir, rule, "title")
    return stories.cluster_digest(stories.cluster_members(clustered, skip_first))


def cluster_digest_pages(
    spark: SparkSession,
    data_dir: str,
    rule: ClusteringConfig = LOOSE,
    page_size: int = 50,
) -> DataFrame:
    """Return a paginated headline digest, for stories too large to fit in a single row."""
    return stories.paged_digest(_members(spark, data_dir, rule, "title"), page_size)


def dedup_by_title(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Deduplicate each clustered report by title, keeping the first article."""
    clustered = _clustered(spark, data_dir, rule, "title", "pub_date", "press_name")
    ordered = report.with_report_position(clustered)
    columns = [*ARTICLE_KEY, "title", "cluster_id", "report_pos"]
    return report.dedup_by_title(ordered.select(*columns)).select(*columns, "n_copies")


def story_keywords(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Label each story with its five highest-weighted words."""
    documents = inputs.documents(spark, data_dir)
    clustered = clustering.cluster_documents(documents, rule=rule, keep_nouns=True)
    return stories.story_keywords(clustered, rule.terms)


def story_quality(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Score each story's cohesion and separation to detect clusters formed by chaining."""
    documents = inputs.documents(spark, data_dir)
    clustered = clustering.cluster_documents(documents, rule=rule, keep_nouns=True)
    return silhouette.story_quality(clustered, rule.terms)


def story_briefing(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """List each story's most representative article per search, then the unclustered articles."""
    documents = inputs.documents(spark, data_dir, "title", "link")
    clustered = clustering.cluster_documents(documents, rule=rule, keep_nouns=True)
    return stories.story_briefing(clustered, rule.terms).select(
        "spec_id", "briefing_pos", "seq", "cluster_id", "n_articles", "title", "link"
    )


def story_timeline(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Summarise each story's size, earliest publisher, and first, peak and last dates."""
    members = _members(spark, data_dir, rule, "pub_date", "press_name", "title")
    return stories.story_timeline(members)


def story_threads(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Track stories across runs and keywords, even though cluster IDs are local to each report."""
    return stories.story_threads(_members(spark, data_dir, rule, "link"))


def syndication_pairs(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Find pairs of publishers that repeatedly publish the same stories."""
    return stories.syndication_pairs(_members(spark, data_dir, rule, "press_name"))


def publisher_scoops(
    spark: SparkSession, data_dir: str, rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Identify which publishers report stories first and which follow."""
    return stories.publisher_scoops(
        _members(spark, data_dir, rule, "pub_date", "press_name")
    )
