"""Explicit schemas of the input tables, so no read ever infers types."""

from pyspark.sql import types as T

COMMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("controversiality", T.IntegerType()),
        T.StructField("gilded", T.IntegerType()),
        T.StructField("edited", T.LongType()),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("link_flair_text", T.StringType()),
    ]
)

ANNOTATIONS = T.StructType(
    [
        T.StructField("comment_id", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

MAP_STATES = T.StructType(
    [
        T.StructField("shape_seq", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("lower48", T.BooleanType()),
        T.StructField("vertex_count", T.IntegerType()),
    ]
)

BY_NAME = {
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "annotations": ANNOTATIONS,
    "map_states": MAP_STATES,
}

RATES = "{key}, Positive DOUBLE, Negative DOUBLE"
