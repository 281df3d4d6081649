"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant is a complete query over views named after the input tables
(comments, submissions, annotations, map_states).  The tokenizer here is an
independent, per-token formulation of the rules in
:mod:`forumlens.functions.text`, so agreement between the two is a real check.
DuckDB lowercases the Turkish dotted capital I and a word-final capital sigma
differently from Java and Python, so those two are rewritten before ``lower``.
"""

# ASCII punctuation without '%', the characters stripped from token ends.
_P = "!\"#$&'()*+,-./:;<=>?@[\\]^_`{|}~"
_P_SQL = _P.replace("'", "''")
_P_CLASS = r"""[!"#$&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
_URL = r"\b(?:https?://|www[0-9]{0,3}[.]|[a-z0-9.\-]+[.][a-z]{2,4}/).*$"

LOWER_BODY = "lower(regexp_replace(replace(coalesce(body, ''), 'İ', 'i' || chr(775)), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"


def grams_cte(src: str, p: str = "") -> str:
    """CTEs from relation ``src`` (with a ``body`` column) to ``{p}_grams`` with clauses and n-gram lists."""
    return f"""
{p}_tok AS (
  SELECT *, list_filter(regexp_split_to_array({LOWER_BODY}, '[ \\n\\t]+'), lambda x: x <> '') AS _w FROM {src}
),
{p}_cln AS (
  SELECT *, list_transform(_w, lambda x: regexp_replace(x, '{_URL}', '')) AS _u FROM {p}_tok
),
{p}_mark AS (
  SELECT *, array_to_string(list_transform(_u, lambda x:
      CASE WHEN trim(x, '{_P_SQL}') = '' THEN ''
           WHEN regexp_matches(x, '[.!?,;:]{_P_CLASS}*$') THEN trim(x, '{_P_SQL}') || chr(10)
           ELSE trim(x, '{_P_SQL}') || ' ' END), '') AS _m
  FROM {p}_cln
),
{p}_cl AS (
  SELECT *, list_filter(list_transform(string_split(_m, chr(10)), lambda c: list_filter(string_split(c, ' '), lambda w: w <> '')),
                        lambda c: len(c) > 0) AS clauses
  FROM {p}_mark
),
{p}_g AS (
  SELECT *,
    flatten(clauses) AS unigrams,
    flatten(list_transform(clauses, lambda c: list_transform(range(1, len(c)), lambda i: c[i] || '_' || c[i + 1]))) AS bigrams,
    flatten(list_transform(clauses, lambda c: list_transform(range(1, greatest(len(c) - 1, 1)), lambda i: c[i] || '_' || c[i + 1] || '_' || c[i + 2]))) AS trigrams
  FROM {p}_cl
),
{p}_grams AS (
  SELECT *, list_concat(list_concat(unigrams, bigrams), trigrams) AS grams FROM {p}_g
)"""


GRAMS_CTE = grams_cte("_src")

KEPT = "body IS NOT NULL AND NOT starts_with(body, '&gt') AND NOT contains(body, '/s')"
STATE_NAMES = "(SELECT DISTINCT state_name FROM map_states WHERE state_name <> 'Puerto Rico')"
STATE_OF_FLAIR = f"CASE WHEN author_flair_text IN {STATE_NAMES} THEN author_flair_text ELSE '' END"
DAY_OF_CREATED = "(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER))"
DAY_OF_C_CREATED = DAY_OF_CREATED.replace("created_utc", "c.created_utc")
STORY_ID = "substring(link_id, 4)"

# Labelled pairs (every annotation row x every comment row of its id) with n-grams.
LABELLED_CTE = (
    "_lsrc AS (SELECT c.id, c.retrieved_on, c.body, a.label AS raw_label FROM annotations a JOIN comments c ON a.comment_id = c.id),"
    + grams_cte("_lsrc", "_l")
)
VOCAB_CTE = (
    LABELLED_CTE
    + """,
_vt AS (SELECT unnest(list_distinct(grams)) AS term FROM _l_grams),
vocab AS (SELECT term, count(*) AS doc_count FROM _vt GROUP BY term HAVING count(*) >= 10)"""
)

FACTS_CTE = f"""_facts AS (
  SELECT c.id, s.title, {STATE_OF_FLAIR} AS state, {DAY_OF_C_CREATED} AS day, c.score AS comment_score, s.score AS story_score,
         {STORY_ID} AS story_id, c.created_utc
  FROM comments c JOIN submissions s ON {STORY_ID} = s.id
  WHERE {KEPT}
)"""


def _src_comments(select: str) -> str:
    return f"WITH _src AS (SELECT * FROM comments), {GRAMS_CTE}\n{select}"


SPLIT_WORDS = f"SELECT id, list_filter(regexp_split_to_array({LOWER_BODY}, '[ \\n\\t]+'), lambda x: x <> '') AS words FROM comments"
STRIP_URLS = f"""
SELECT id, CASE WHEN body IS NULL THEN NULL ELSE
  array_to_string(list_transform(regexp_extract_all({LOWER_BODY}, '[^ \\n\\t]+|[ \\n\\t]+'),
                                 lambda x: regexp_replace(x, '{_URL}', '')), '')
  END AS text
FROM comments
"""
TRIM_PUNCTUATION = _src_comments("SELECT id, flatten(clauses) AS tokens FROM _grams")
SPLIT_CLAUSES = _src_comments("SELECT id, clauses FROM _grams")
COMMENT_UNIGRAMS = _src_comments("SELECT id, unigrams FROM _grams")
COMMENT_BIGRAMS = _src_comments("SELECT id, bigrams FROM _grams")
COMMENT_TRIGRAMS = _src_comments("SELECT id, trigrams FROM _grams")
COMMENT_NGRAMS = _src_comments("SELECT id, grams FROM _grams")
SQL_TEXT_FUNCTIONS = _src_comments(f"SELECT id, grams, {STATE_OF_FLAIR} AS state, {STORY_ID} AS story_id FROM _grams")

KEPT_COMMENTS = f"SELECT * FROM comments WHERE {KEPT}"
STORY_ID_FROM_LINK = f"SELECT id, link_id, {STORY_ID} AS story_id FROM comments"
FLAIR_STATE = f"SELECT id, author_flair_text, {STATE_OF_FLAIR} AS state FROM comments"
COMMENT_DAY = f"SELECT id, created_utc, {DAY_OF_CREATED} AS day FROM comments"
COMMENT_STORY_FACTS = f"WITH {FACTS_CTE} SELECT id, title, state, day, comment_score, story_score FROM _facts"

LABELLED_COMMENTS = f"WITH {LABELLED_CTE} SELECT id, raw_label, grams FROM _l_grams"
TRAINING_LABELS = """
SELECT c.id, a.label AS raw_label,
       CASE WHEN trim(a.label) = '1' THEN 1 ELSE 0 END AS positive,
       CASE WHEN trim(a.label) = '-1' THEN 1 ELSE 0 END AS negative
FROM annotations a JOIN comments c ON a.comment_id = c.id
"""
SENTIMENT_VOCABULARY = f"WITH {VOCAB_CTE} SELECT term, doc_count FROM vocab"
LABELLED_TERM_VECTORS = f"""
WITH {VOCAB_CTE},
_lr AS (SELECT row_number() OVER () AS _rid, id, raw_label, grams FROM _l_grams),
_lx AS (SELECT _rid, unnest(list_distinct(grams)) AS term FROM _lr),
_lk AS (SELECT _rid, list_sort(list(term)) AS terms FROM _lx JOIN vocab USING (term) GROUP BY _rid)
SELECT id, raw_label, coalesce(terms, []) AS terms FROM _lr LEFT JOIN _lk USING (_rid)
"""
LABELLED_SPLIT = """
SELECT c.id, a.label AS raw_label,
       CASE WHEN CAST(('0x' || substring(md5('42:' || c.id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.5 THEN 'train' ELSE 'test' END AS half
FROM annotations a JOIN comments c ON a.comment_id = c.id
"""
CORPUS_TERM_DOCUMENT_FREQUENCY = f"""
WITH _src AS (SELECT row_number() OVER () AS _rid, * FROM comments WHERE {KEPT}), {GRAMS_CTE},
_occ AS (SELECT _rid, unnest(grams) AS term FROM _grams)
SELECT term, count(DISTINCT _rid) AS doc_count, count(*) AS occurrences FROM _occ GROUP BY term
"""

LABEL_DISTRIBUTION = "SELECT label, count(*) AS rows, count(DISTINCT comment_id) AS comments FROM annotations GROUP BY label"
ANNOTATION_CONFLICTS = """
WITH wf AS (SELECT comment_id, CAST(trim(label) AS INTEGER) AS lab FROM annotations WHERE trim(label) IN ('1', '0', '-1'))
SELECT comment_id, list_sort(list_distinct(list(lab))) AS labels, count(*) AS rows
FROM wf GROUP BY comment_id HAVING count(DISTINCT lab) >= 2
"""
UNMATCHED_ANNOTATIONS = """
SELECT comment_id, annotator, batch, label FROM annotations a
WHERE NOT EXISTS (SELECT 1 FROM comments c WHERE c.id = a.comment_id)
"""
ORPHAN_COMMENTS = f"""
SELECT id, link_id, created_utc FROM comments c
WHERE link_id IS NULL OR NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = substring(c.link_id, 4))
"""
FLAIR_RESOLUTION_SUMMARY = f"""
SELECT author_flair_text AS flair, {STATE_OF_FLAIR} AS state, count(*) AS rows FROM comments GROUP BY author_flair_text
"""
DUPLICATE_STORY_IDS = """
SELECT id, count(*) AS copies, count(DISTINCT retrieved_on) AS distinct_crawls, min(score) AS min_score, max(score) AS max_score
FROM submissions GROUP BY id HAVING count(*) > 1
"""
DAILY_COMMENT_VOLUME = f"""
WITH {FACTS_CTE},
raw AS (
  SELECT {DAY_OF_CREATED} AS day, count(*) AS raw_rows, count(DISTINCT id) AS distinct_ids,
         CAST(sum(CASE WHEN {KEPT} THEN 1 ELSE 0 END) AS BIGINT) AS kept_rows
  FROM comments GROUP BY 1
),
f AS (SELECT day, count(*) AS fact_rows FROM _facts GROUP BY day)
SELECT raw.day, raw_rows, distinct_ids, kept_rows, CAST(coalesce(fact_rows, 0) AS BIGINT) AS fact_rows
FROM raw LEFT JOIN f ON raw.day = f.day
"""
DROPPED_COMMENT_SUMMARY = f"""
SELECT CASE WHEN body IS NULL THEN 'null_body'
            WHEN starts_with(body, '&gt') THEN 'quote'
            WHEN contains(body, '/s') THEN 'sarcasm'
            WHEN link_id IS NULL OR NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = substring(c.link_id, 4)) THEN 'no_story'
            ELSE 'kept' END AS reason,
       count(*) AS rows
FROM comments c GROUP BY 1
"""

def latest_sql(table: str, where: str = "TRUE") -> str:
    """Latest crawl per id of ``table`` (rows equal in id and retrieved_on are identical copies)."""
    return f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS _rn FROM {table} WHERE {where}
) WHERE _rn = 1"""


VALID_LINK = "link_id IS NOT NULL AND starts_with(link_id, 't3_') AND length(link_id) >= 4"
COMMENT_INGEST_JOB = f"SELECT *, {DAY_OF_CREATED} AS day FROM ({latest_sql('comments', VALID_LINK)})"
SUBMISSION_INGEST_JOB = latest_sql("submissions")
ANNOTATION_INGEST_JOB = "SELECT comment_id, CAST(trim(label) AS INTEGER) AS label FROM annotations WHERE trim(label) IN ('1', '0', '-1')"

COMMENT_THREADS = f"""
WITH RECURSIVE _lc AS ({latest_sql("comments")}),
_up AS (
  SELECT id, id AS top_id, 0 AS depth FROM _lc WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT c.id, u.top_id, u.depth + 1 FROM _up u JOIN _lc c ON c.parent_id = 't1_' || u.id
)
SELECT id, top_id, CAST(depth AS INTEGER) AS depth FROM _lc LEFT JOIN _up USING (id)
"""

DELETION_PURGE_JOB = f"""
SELECT * FROM comments
WHERE id NOT IN (SELECT id FROM ({latest_sql("comments")}) WHERE body IN ('[deleted]', '[removed]'))
"""

ALL = {
    "comment_threads": COMMENT_THREADS,
    "deletion_purge_job": DELETION_PURGE_JOB,
    "comment_ingest_job": COMMENT_INGEST_JOB,
    "submission_ingest_job": SUBMISSION_INGEST_JOB,
    "annotation_ingest_job": ANNOTATION_INGEST_JOB,
    "split_words": SPLIT_WORDS,
    "strip_urls": STRIP_URLS,
    "trim_punctuation": TRIM_PUNCTUATION,
    "split_clauses": SPLIT_CLAUSES,
    "comment_unigrams": COMMENT_UNIGRAMS,
    "comment_bigrams": COMMENT_BIGRAMS,
    "comment_trigrams": COMMENT_TRIGRAMS,
    "comment_ngrams": COMMENT_NGRAMS,
    "sql_text_functions": SQL_TEXT_FUNCTIONS,
    "kept_comments": KEPT_COMMENTS,
    "story_id_from_link": STORY_ID_FROM_LINK,
    "flair_state": FLAIR_STATE,
    "comment_day": COMMENT_DAY,
    "comment_story_facts": COMMENT_STORY_FACTS,
    "labelled_comments": LABELLED_COMMENTS,
    "training_labels": TRAINING_LABELS,
    "sentiment_vocabulary": SENTIMENT_VOCABULARY,
    "labelled_term_vectors": LABELLED_TERM_VECTORS,
    "labelled_split": LABELLED_SPLIT,
    "corpus_term_document_frequency": CORPUS_TERM_DOCUMENT_FREQUENCY,
    "label_distribution": LABEL_DISTRIBUTION,
    "annotation_conflicts": ANNOTATION_CONFLICTS,
    "unmatched_annotations": UNMATCHED_ANNOTATIONS,
    "orphan_comments": ORPHAN_COMMENTS,
    "flair_resolution_summary": FLAIR_RESOLUTION_SUMMARY,
    "duplicate_story_ids": DUPLICATE_STORY_IDS,
    "daily_comment_volume": DAILY_COMMENT_VOLUME,
    "dropped_comment_summary": DROPPED_COMMENT_SUMMARY,
}
