"""Fact rows: kept comments joined to their stories, optionally scored and flagged.

A fact row is one (comment row, story row) pair with the columns every
sentiment report groups by: ``id, title, state, day, comment_score,
story_score`` (+ ``p_pos, p_neg, pos, neg`` once scored).

Repeated crawls make duplicate rows; rows equal in ``(id, retrieved_on)`` are
identical copies.  Scoring with a term-weight table folds each comment's
exploded (row, term) pairs and its identical copies with a map-side hash
aggregate, so one narrow row per distinct comment version is shuffled; the
copies are restored after the story join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.scalar import epoch_to_day, sigmoid, strip_id_prefix, threshold_flag
from forumlens.functions.text import with_grams
from forumlens.operators import joins
from forumlens.operators.filters import kept_comments
from forumlens.operators.states import with_state

FACT_COLUMNS = ["id", "title", "state", "day", "comment_score", "story_score"]
SCORED_COLUMNS = FACT_COLUMNS + ["p_pos", "p_neg", "pos", "neg"]

# The project's flag thresholds on the class-1 probabilities (strictly above).
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25


def story_side(submissions: DataFrame) -> DataFrame:
    """Narrow story columns for the fact join, renamed so they never clash with comment columns."""
    return submissions.select(F.col("id").alias("__story_id"), "title", F.col("score").alias("story_score"))


def comment_side(comments: DataFrame, names: DataFrame, tz: str = "UTC") -> DataFrame:
    """Comment columns of a fact row plus ``story_id``, computed before the join."""
    c = with_state(comments, names)
    return c.withColumn("story_id", strip_id_prefix("link_id")).withColumn("day", epoch_to_day("created_utc", tz)).withColumnRenamed(
        "score", "comment_score"
    )


def hot_story_ids(comments: DataFrame, fraction: float = joins.HOT_FRACTION) -> list:
    """Story ids holding at least ``fraction`` of the comments (from a two-column scan)."""
    return joins.hot_keys(comments.select(strip_id_prefix("link_id").alias("story_id")), "story_id", fraction)


def hot_stories_unless_broadcast(comments: DataFrame, submissions: DataFrame, hot: Sequence | None, broadcast: bool | None = None) -> Sequence:
    """``hot`` if given, else the hot story ids; none are looked up where the story side is broadcast anyway."""
    if hot is not None:
        return hot
    small = joins.fits_broadcast(story_side(submissions)) if broadcast is None else broadcast
    return () if small else hot_story_ids(comments)


def join_stories(
    comment_rows: DataFrame, submissions: DataFrame, hot: Sequence | None = None, salt_cols: Sequence[str] = ("id",), broadcast: bool | None = None
) -> DataFrame:
    """Inner join of comment rows (with ``story_id``) to every story row of that id."""
    return joins.skew_aware_join(
        comment_rows, story_side(submissions), "story_id", "__story_id", "inner", hot=hot, salt_cols=salt_cols, broadcast=broadcast
    )


def comment_story_facts(comments: DataFrame, submissions: DataFrame, names: DataFrame, tz: str = "UTC", hot: Sequence | None = None) -> DataFrame:
    """Kept comments joined to their stories, projected to the fact columns."""
    kept = kept_comments(comments).select("id", "link_id", "author_flair_text", "created_utc", "score")
    rows = comment_side(kept, names, tz)
    return join_stories(rows, submissions, hot).select(*FACT_COLUMNS)


def restore_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times and drop the count."""
    return df.withColumn("__rep", F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int")))).drop("__rep", copies_col)


def term_weight_margins(
    rows: DataFrame,
    weights: DataFrame,
    key_cols: Sequence[str],
    carry: Sequence[str],
    grams_col: str = "grams",
    weight_cols: Sequence[str] = ("w_pos", "w_neg"),
    margin_cols: Sequence[str] = ("m_pos", "m_neg"),
    broadcast: bool | None = None,
) -> DataFrame:
    """Per row: the sum of the weights of the distinct known terms among its grams.

    ``rows`` must be unique by ``key_cols``; the result has ``key_cols``,
    ``carry`` and one margin column per weight column (0 when no term is
    known).  A weight table of checked size is broadcast, so when ``rows`` is
    already partitioned by ``key_cols`` explode, join and aggregate run in one
    stage; of a larger one, which needs a ``doc_count``, frequent terms still are.
    """
    exploded = rows.select(*key_cols, *carry, F.explode_outer(F.array_distinct(F.col(grams_col))).alias("__term"))
    joined = joins.join_terms(exploded, weights, weight_cols, broadcast)
    aggs = [F.first(c).alias(c) for c in carry]
    aggs += [F.sum(F.coalesce(F.col(wc), F.lit(0.0))).alias(mc) for wc, mc in zip(weight_cols, margin_cols)]
    return joined.groupBy(*key_cols).agg(*aggs)


def weight_scores(
    versions: DataFrame, weights: DataFrame, intercepts: tuple[float, float], carry: Sequence[str] = (), broadcast: bool | None = None
) -> DataFrame:
    """``id, retrieved_on, carry..., p_pos, p_neg`` for comment versions with ``grams``."""
    margins = term_weight_margins(versions, weights, ["id", "retrieved_on"], list(carry), broadcast=broadcast)
    return margins.select(
        "id",
        "retrieved_on",
        *carry,
        sigmoid(F.lit(float(intercepts[0])) + F.col("m_pos")).alias("p_pos"),
        sigmoid(F.lit(float(intercepts[1])) + F.col("m_neg")).alias("p_neg"),
    )


def flag(df: DataFrame, pos_threshold: float = POSITIVE_THRESHOLD, neg_threshold: float = NEGATIVE_THRESHOLD) -> DataFrame:
    """Add the 0/1 flags ``pos`` and ``neg`` from ``p_pos`` and ``p_neg``; the flags are independent."""
    return df.withColumn("pos", threshold_flag("p_pos", pos_threshold)).withColumn("neg", threshold_flag("p_neg", neg_threshold))


def copy_folded_margins(
    rows: DataFrame,
    weights: DataFrame,
    group_cols: Sequence[str],
    grams_col: str = "grams",
    weight_cols: Sequence[str] = ("w_pos", "w_neg"),
    margin_cols: Sequence[str] = ("m_pos", "m_neg"),
    broadcast: bool | None = None,
) -> DataFrame:
    """Per group of identical rows: ``group_cols``, ``copies`` and the margin of one copy.

    ``group_cols`` must identify a row's content (a comment version plus the
    columns that depend on it).  Every row is exploded into its distinct
    terms with ``posexplode_outer``; position 0 (or NULL for no term) marks one
    row, so ``copies`` is the number of identical rows and each margin is the
    weight sum divided by it.  All aggregates are fixed-width sums, so the map
    side folds a row's terms with a hash aggregate and only one narrow row per
    comment is shuffled.  The division is exact when the weights are dyadic
    fractions, as the sums then are exact in any order.
    """
    exploded = rows.select(*group_cols, F.posexplode_outer(F.array_distinct(F.col(grams_col))).alias("__pos", "__term"))
    joined = joins.join_terms(exploded, weights, weight_cols, broadcast)
    first = F.when(F.col("__pos").isNull() | (F.col("__pos") == 0), F.lit(1)).otherwise(F.lit(0))
    aggs = [F.sum(first).cast("long").alias("copies")]
    aggs += [F.sum(F.coalesce(F.col(wc), F.lit(0.0))).alias(mc) for wc, mc in zip(weight_cols, margin_cols)]
    g = joined.groupBy(*group_cols).agg(*aggs)
    return g.select(*group_cols, "copies", *[(F.col(mc) / F.col("copies")).alias(mc) for mc in margin_cols])


def weight_scored_facts(
    comments: DataFrame,
    submissions: DataFrame,
    names: DataFrame,
    weights: DataFrame,
    intercepts: tuple[float, float],
    tz: str = "UTC",
    hot: Sequence | None = None,
    pos_threshold: float = POSITIVE_THRESHOLD,
    neg_threshold: float = NEGATIVE_THRESHOLD,
    extra: Sequence[str] = (),
    broadcast_weights: bool | None = None,
    broadcast_stories: bool | None = None,
) -> DataFrame:
    """Scored fact rows from a linear model given as a term-weight table.

    ``weights`` has columns ``term, w_pos, w_neg``; ``p = sigmoid(intercept +
    sum of weights of the distinct known terms)``.  Comments are tokenized in
    the scan stage, identical copies are folded with their margins before the
    shuffle and the story join, and restored afterwards.  ``extra`` adds
    ``story_id`` or comment columns (such as ``author``) to the output.
    ``names`` may be a resolved list, and the two broadcast decisions may be
    passed in, so that a stream makes them once rather than per micro-batch.
    """
    base = ["id", "retrieved_on", "link_id", "body", "author_flair_text", "created_utc", "score"]
    from_comments = [c for c in extra if c in comments.columns]
    kept = kept_comments(comments).select(*base, *[c for c in from_comments if c not in base])
    rows = with_grams(comment_side(kept, names, tz))
    group = ["id", "retrieved_on", "story_id", "state", "day", "comment_score", *from_comments]
    m = copy_folded_margins(rows, weights, group, broadcast=broadcast_weights)
    scored = m.select(
        *group,
        "copies",
        sigmoid(F.lit(float(intercepts[0])) + F.col("m_pos")).alias("p_pos"),
        sigmoid(F.lit(float(intercepts[1])) + F.col("m_neg")).alias("p_neg"),
    )
    hot = hot_stories_unless_broadcast(comments, submissions, hot, broadcast_stories)
    facts = restore_copies(join_stories(scored, submissions, hot, salt_cols=("id", "retrieved_on"), broadcast=broadcast_stories))
    return flag(facts.select(*FACT_COLUMNS, "p_pos", "p_neg", *extra), pos_threshold, neg_threshold)


def state_rows(comments: DataFrame, submissions: DataFrame, names: DataFrame) -> DataFrame:
    """``state, times, grams`` of kept comments with a known state; ``times`` is the number of story rows of each."""
    kept = kept_comments(comments).select("id", "link_id", "body", "author_flair_text")
    rows = with_state(kept, names).where("state <> ''").withColumn("story_id", strip_id_prefix("link_id"))
    stories = submissions.groupBy(F.col("id").alias("__story_id")).agg(F.count("*").alias("times"))
    joined = joins.skew_aware_join(rows, stories, "story_id", "__story_id", salt_cols=("id",))
    return with_grams(joined.select("state", "times", "body")).drop("body")


def prepared_weight_scorer(
    submissions: DataFrame,
    names: DataFrame,
    weights: DataFrame,
    intercepts: tuple[float, float],
    tz: str = "UTC",
    pos_threshold: float = POSITIVE_THRESHOLD,
    neg_threshold: float = NEGATIVE_THRESHOLD,
):
    """``score(comments) -> scored facts`` with the state names and broadcast decisions resolved once.

    For micro-batches: each call then plans the scoring without extra jobs.
    """
    from forumlens.operators.states import state_name_list

    listed = state_name_list(names)
    resolved = listed if listed is not None else names
    w_small = joins.fits_broadcast(weights.select("term", "w_pos", "w_neg"), joins.BROADCAST_TERMS)
    s_small = joins.fits_broadcast(story_side(submissions))

    def score(comments: DataFrame) -> DataFrame:
        return weight_scored_facts(
            comments,
            submissions,
            resolved,
            weights,
            intercepts,
            tz,
            None,
            pos_threshold,
            neg_threshold,
            broadcast_weights=w_small,
            broadcast_stories=s_small,
        )

    return score


def model_scored_facts(
    comments: DataFrame,
    submissions: DataFrame,
    names: DataFrame,
    scorer,
    tz: str = "UTC",
    hot: Sequence | None = None,
    pos_threshold: float = POSITIVE_THRESHOLD,
    neg_threshold: float = NEGATIVE_THRESHOLD,
) -> DataFrame:
    """Scored fact rows from a per-row scorer: ``scorer(df_with_grams) -> df + p_pos, p_neg``.

    Used with the saved MLlib pipeline, whose transform is a per-row JVM
    projection; scoring happens before the story join, once per comment row.
    """
    kept = kept_comments(comments).select("id", "link_id", "body", "author_flair_text", "created_utc", "score")
    rows = with_grams(comment_side(kept, names, tz))
    scored = scorer(rows).select("id", "story_id", "state", "day", "comment_score", "p_pos", "p_neg")
    facts = join_stories(scored, submissions, hot_stories_unless_broadcast(comments, submissions, hot))
    return flag(facts.select(*FACT_COLUMNS, "p_pos", "p_neg"), pos_threshold, neg_threshold)
