"""Industries for domain categories that name no code, by similarity of their words.

Category and industry title texts become sets of lower-case words (stop words dropped).
Each word weighs its inverse document frequency over the industry titles, so words that
many titles share count little. A category and a title score the weighted Jaccard
similarity of their word sets; the best-scoring title (ties to the lower code) wins, and its
score tells how far to trust it.

Only pairs that share a word are formed: word lists of both sides are joined on the word,
the industry side (a fixed code list) broadcast after a row count, and the weights are
summed per pair. No category is compared with every title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.operators.keys import sized_broadcast
from harvestar.plans import census
from harvestar.sources.tables import read_table

# Common English words that carry no meaning for matching.
STOP_WORDS = ("a", "an", "and", "as", "at", "by", "for", "from", "in", "into", "of", "on", "or",
              "the", "to", "with", "other", "not", "specified", "all", "except")


def words(text) -> F.Column:
    """Distinct lower-case letter runs of at least two letters, minus stop words, with plurals
    as singulars (berries as berry, nuts as nut)."""
    runs = F.split(F.lower(F.regexp_replace(text, r"[^\p{L}]+", " ")), " ")
    kept = F.filter(runs, lambda w: (F.length(w) >= 2) & ~w.isin(*STOP_WORDS))
    single = F.transform(kept, lambda w: F.regexp_replace(F.regexp_replace(w, r"(?<=..)ies\z", "y"), r"(?<=..[^su])s\z", ""))
    return F.array_distinct(single)


def match(categories: DataFrame, industries: DataFrame) -> DataFrame:
    """Best industry per category text: (domaincat_desc, naics_code, naics_description,
    score, shared_words); categories that share no word with any title get NULLs."""
    titles = industries.select("naics_code", "naics_description",
                               words("naics_description").alias("_w"))
    n_titles = F.lit(industries.count()).cast("double")
    title_words = titles.select("naics_code", F.explode("_w").alias("word"))
    weights = (title_words.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
               .withColumn("weight", F.log(F.lit(1.0) + n_titles / F.col("_df"))).select("word", "weight"))
    weights = sized_broadcast(weights)
    title_mass = (title_words.join(weights, "word").groupBy("naics_code")
                  .agg(F.sum("weight").alias("_title_mass")))
    cats = categories.select("domaincat_desc").distinct().select("domaincat_desc", words("domaincat_desc").alias("_w"))
    cat_words = cats.select("domaincat_desc", F.explode("_w").alias("word"))
    # Category words unknown to every title still count in the category's mass.
    cat_mass = (cat_words.join(weights, "word", "left")
                .groupBy("domaincat_desc")
                .agg(F.sum(F.coalesce("weight", F.log(F.lit(1.0) + n_titles))).alias("_cat_mass")))
    shared = (cat_words.join(weights, "word").join(sized_broadcast(title_words), "word")
              .groupBy("domaincat_desc", "naics_code")
              .agg(F.sum("weight").alias("_shared"), F.sort_array(F.collect_list("word")).alias("shared_words")))
    scored = (shared.join(cat_mass, "domaincat_desc").join(sized_broadcast(title_mass), "naics_code")
              .withColumn("score", F.col("_shared") / (F.col("_cat_mass") + F.col("_title_mass") - F.col("_shared"))))
    best = (scored.groupBy("domaincat_desc")
            .agg(F.max_by(F.struct("naics_code", "score", "shared_words"),
                          F.struct("score", (-F.col("naics_code")).alias("_lower_code"))).alias("b"))
            .select("domaincat_desc", "b.*"))
    return (cats.select("domaincat_desc").join(best, "domaincat_desc", "left")
            .join(sized_broadcast(industries), "naics_code", "left")
            .select("domaincat_desc", "naics_code", "naics_description", "score", "shared_words"))


def unmatched_categories(dump: DataFrame, industries: DataFrame) -> DataFrame:
    """Distinct domain categories whose text names no industry code, known or unknown."""
    return (census.category_industry_map(dump, industries)
            .where(F.col("naics_code").isNull()).select("domaincat_desc"))


def match_categories_to_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Best-matching industry, by weighted word overlap, for each category whose text names no code: those of
    the census dump and the labels of other publishers, which spell the industry out."""
    industries = census.load_industry_codes(read_table(spark, folder, "industry_sheet"))
    industries = industries.where(F.col("naics_description").isNotNull()).checkpoint(eager=True)
    texts = [read_table(spark, folder, t).select("domaincat_desc") for t in ("census_dump", "category_labels")]
    return match(unmatched_categories(texts[0].unionByName(texts[1]), industries), industries)
