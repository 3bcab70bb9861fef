"""Discover recurring themes in ticket text without using labels or tags.

Each ticket is a TF-IDF vector over all its informative words, including error codes. A word's *strength* is its
total weight across those vectors, so it is high when the word dominates many tickets. A word that occurs in more
tickets than the average theme size, such as "slow", spans several themes, so its strength is divided among them.
Each ticket votes for its strongest word, and the words with the highest weighted vote totals become the theme
keywords. Co-occurring words appear in the same tickets, so only one of them receives those votes, and the others
contribute to the theme's name.

The algorithm is deterministic and needs no fixed vocabulary. Only one row per theme is ever collected on one node.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    log1p,
    row_number,
    sort_array,
    split,
    struct,
    zeroifnull,
)

from desklake.functions.text import words
from desklake.functions.time import period_start
from desklake.kpis.measures import share
from desklake.operators.fact import distinct_tags
from desklake.operators.versions import first_per_key
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Warehouse

NAME = "ticket_themes"
THEMES_TABLE = "themes"
VOLUME_TABLE = "theme_volume"
DEFAULT_NUM_THEMES = 80
MIN_TICKETS = 3
WORDS_PER_NAME = 3
STOP_WORD_LANGUAGES = (
    "english",
    "french",
    "german",
    "italian",
    "portuguese",
    "russian",
    "spanish",
)

# Weight of a word in the subject relative to one in the description.
SUBJECT_WEIGHT = 2
# Words in more than this fraction of tickets in most months are boilerplate, such as greetings or template text.
BOILERPLATE_SHARE = 0.1


def extract_ticket_terms(tickets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a row per ``ticket_id`` and distinct ``word`` in its full subject and description, with ``emphasis``."""
    tokenized = tickets.select(
        "ticket_id",
        *extra_columns,
        words("subject").alias("head"),
        words("description").alias("body"),
    )
    word_groups_expr = f"""inline(array(
        struct(array_intersect(head, body) AS words, {SUBJECT_WEIGHT + 1} AS emphasis),
        struct(array_except(head, body) AS words, {SUBJECT_WEIGHT} AS emphasis),
        struct(array_except(body, head) AS words, 1 AS emphasis)))"""
    word_groups = tokenized.selectExpr("ticket_id", *extra_columns, word_groups_expr)
    return word_groups.select(
        "ticket_id", *extra_columns, explode("words").alias("word"), "emphasis"
    )


def _compute_idf(terms: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute the inverse document frequency of each recurring word, excluding stop words and boilerplate.

    A word that spikes in only a few months, as in an outage, is not boilerplate regardless of overall frequency.
    """
    monthly_totals = (
        tickets.groupBy("month_start")
        .agg(count("*").alias("all_tickets"))
        .alias("months")
    )
    word_stats = (
        terms.groupBy("month_start", "word")
        .count()
        .alias("uses")
        .join(monthly_totals, expr("uses.month_start <=> months.month_start"))
        .groupBy("word")
        .agg(
            F.sum("count").alias("tickets"),
            count_if(col("count") > col("all_tickets") * BOILERPLATE_SHARE).alias(
                "flooded_months"
            ),
        )
    )
    num_months, num_tickets = monthly_totals.agg(
        count("*"), zeroifnull(F.sum("all_tickets"))
    ).first()
    stop_words = [
        word
        for lang in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(lang)
    ]
    informative_words = word_stats.filter(
        (col("tickets") >= MIN_TICKETS)
        & (col("flooded_months") <= max(num_months / 2, 1))
        & ~array_contains(split(lit(" ".join(stop_words)), " "), col("word"))
    )
    return informative_words.select(
        "word", log1p(num_tickets / col("tickets")).alias("rarity")
    )


def assign_themes(themes: DataFrame, terms: DataFrame) -> DataFrame:
    """Assign each ticket with a keyword its strongest matching theme, which has the lowest ``theme_id``."""
    # Safe to broadcast: there is one row per theme, and the number of themes is bounded by a parameter.
    matches = terms.join(
        broadcast(themes.selectExpr("key_word AS word", "theme_id")), "word"
    )
    return matches.groupBy("ticket_id").agg(F.min("theme_id").alias("theme_id"))


def find_themes(terms: DataFrame, tickets: DataFrame, themes: int) -> DataFrame:
    """Return up to ``themes`` top-voted themes, each with its ``theme_id``, ``key_word`` and name (``theme``).

    A name consists of the theme's highest-weighted word and the next-ranked words with at least half its weight.
    """
    squared_tfidf = (col("emphasis") * col("rarity")) ** 2
    # Fixed-point weights (millionths) make sums order-independent, so words that always co-occur tie exactly.
    weight = (
        1e6 * squared_tfidf / F.sum(squared_tfidf).over(Window.partitionBy("ticket_id"))
    ).cast("bigint")
    weighted_terms = materialize(
        terms.join(_compute_idf(terms, tickets), "word").select(
            "ticket_id", "word", weight.alias("weight")
        )
    )
    themes_spanned = greatest(count("*") * themes / max(tickets.count(), 1), lit(1))
    strengths = materialize(
        weighted_terms.groupBy("word").agg(
            (F.sum("weight") / themes_spanned).alias("strength")
        )
    )
    votes = first_per_key(
        weighted_terms.join(strengths, "word"),
        ["ticket_id"],
        [desc("strength"), "word"],
    )
    candidates = (
        votes.groupBy("word", "strength")
        .agg(F.sum("weight").alias("votes"))
        .orderBy(desc("votes"), "word")
    )
    theme_id = row_number().over(Window.orderBy(desc("strength"), "word")) - 1
    keywords = materialize(
        candidates.limit(themes).select(
            theme_id.alias("theme_id"), col("word").alias("key_word")
        )
    )

    theme_terms = weighted_terms.join(
        assign_themes(keywords, weighted_terms), "ticket_id"
    )
    word_weights = theme_terms.groupBy("theme_id", "word").agg(
        F.sum("weight").alias("weight")
    )
    by_weight = Window.partitionBy("theme_id").orderBy(desc("weight"), "word")
    top_words = word_weights.withColumn("place", row_number().over(by_weight)).filter(
        col("place") <= WORDS_PER_NAME
    )
    name_words = top_words.withColumn("most", first("weight").over(by_weight)).filter(
        "2 * weight >= most"
    )
    theme_name = array_join(
        sort_array(collect_list(struct("place", "word")))["word"], " "
    )
    return keywords.join(
        name_words.groupBy("theme_id").agg(theme_name.alias("theme")), "theme_id"
    )


def theme_volume(ticket_themes: DataFrame) -> DataFrame:
    """Compute each theme's monthly ticket count, share of the month, and count of tickets without its ``top_tag``."""
    tagged = ticket_themes.filter("theme_id IS NOT NULL").select(
        "theme_id", explode(distinct_tags()).alias("top_tag")
    )
    top_tags = first_per_key(
        tagged.groupBy("theme_id", "top_tag").count(),
        ["theme_id"],
        [desc("count"), "top_tag"],
    )
    monthly_counts = (
        ticket_themes.join(broadcast(top_tags), "theme_id", "left")
        .groupBy("theme_id", "theme", "month_start", "top_tag")
        .agg(
            count("*").alias("tickets"),
            expr("count_if(array_contains(tags, top_tag) IS NOT TRUE)").alias(
                "without_top_tag"
            ),
        )
    )
    return monthly_counts.select("*", share(["month_start"]))


def discover_themes(
    warehouse: Warehouse, fact: DataFrame, themes: int = DEFAULT_NUM_THEMES
) -> DataFrame:
    """Publish up to ``themes`` themes, their ticket assignments and their monthly volume, and return the volume.

    Unmatched tickets are counted under a null theme, so monthly totals include every ticket. Use
    :func:`assign_themes` to assign new tickets to the published themes.
    """
    month = period_start("created_at", "month").alias("month_start")
    with work_scope(), warehouse.release() as release:
        tickets = materialize(
            fact.select("ticket_id", month, "tags", "subject", "description")
        )
        terms = materialize(extract_ticket_terms(tickets, "month_start"))
        release.replace(THEMES_TABLE, find_themes(terms, tickets, themes))
        themes_df = release.read(THEMES_TABLE)
        assignments = (
            assign_themes(themes_df, terms)
            .join(broadcast(themes_df), "theme_id")
            .drop("key_word")
        )
        release.replace(
            NAME,
            tickets.drop("subject", "description").join(
                assignments, "ticket_id", "left"
            ),
        )
        release.replace(VOLUME_TABLE, theme_volume(release.read(NAME)))
    return release.read(VOLUME_TABLE)
