"""Reference SQL (DuckDB dialect) for the jobs over raw comments, over views
named after the input tables. Each statement restates a job's definition
independently of the DataFrame code, so tests can compare the two.

DuckDB's regular expressions have no look-behind and no possessive
quantifier, so the sentence break marks each break with a control
character and splits on it, and the token pattern uses a plain '*'.
"""

_INT_TEXT = r"regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL"


def _valid(c: str) -> str:
    return "(" + _INT_TEXT.format(c=c) + ")"


# the token pattern as a SQL string literal body (quote doubled)
_TOKEN = r"""[cf]#|c\+\+|[\p{L}\p{N}]+(?:[-._][\p{L}\p{N}]+)*|''\p{L}+|[^ \t\n\r\f\p{L}\p{N}]"""

SCAN_RAW_COMMENTS_SQL = "SELECT * FROM comment_dump"

PROJECT_COMMENT_FIELDS_SQL = f"""
SELECT comment_id, lower(subreddit) AS subreddit, author,
       CASE WHEN {_valid('created_utc')} THEN CAST(created_utc AS BIGINT) END AS created_utc,
       CASE WHEN {_valid('score')} THEN CAST(score AS BIGINT) END AS score,
       CASE WHEN {_valid('gilded')} THEN CAST(gilded AS BIGINT) END AS gilded,
       body, ingested_at
FROM comment_dump
"""

FILTER_SUBREDDIT_ALLOWLIST_SQL = """
SELECT comment_id, source_table, lower(subreddit) AS subreddit, author, created_utc, score, gilded,
       body, ingested_at
FROM comment_dump WHERE lower(subreddit) IN (SELECT subreddit FROM community_list)
"""

QUARANTINE_BAD_RAW_ROWS_SQL = f"""
SELECT comment_id, source_table, ingested_at, reason FROM (
  SELECT *, CASE WHEN subreddit IS NULL THEN 'null_subreddit'
                 WHEN author IS NULL THEN 'null_author'
                 WHEN created_utc IS NULL OR NOT {_valid('created_utc')} THEN 'bad_created_utc'
                 WHEN score IS NULL OR NOT {_valid('score')} THEN 'bad_score'
                 WHEN gilded IS NULL OR NOT {_valid('gilded')} THEN 'bad_gilded'
                 WHEN body IS NULL THEN 'null_body' END AS reason
  FROM comment_dump
) WHERE reason IS NOT NULL
"""

# rows equal in every column, nulls equal
DUPLICATE_RAW_ROWS_SQL = """
SELECT comment_id, ingested_at, copies FROM (
  SELECT comment_id, source_table, subreddit, author, created_utc, score, gilded, body, ingested_at,
         count(*)::BIGINT AS copies
  FROM comment_dump GROUP BY ALL
) WHERE copies > 1
"""

LATEST_COMMENT_VERSIONS_SQL = """
SELECT DISTINCT d.* FROM comment_dump d
JOIN (SELECT comment_id, max(ingested_at) AS latest FROM comment_dump GROUP BY comment_id) m
  ON d.comment_id = m.comment_id AND d.ingested_at = m.latest
"""

_BODIES = """
WITH bodies AS (
  SELECT DISTINCT ON (comment_id, ingested_at) comment_id, ingested_at, body
  FROM comment_dump WHERE body IS NOT NULL
)
"""

TOKENIZE_TEXT_SQL = _BODIES + f"""
SELECT comment_id, ingested_at, regexp_extract_all(lower(body), '{_TOKEN}') AS tokens,
       CAST(len(regexp_extract_all(lower(body), '{_TOKEN}')) AS INTEGER) AS n_tokens
FROM bodies
"""

EXTRACT_KEYWORDS_SQL = _BODIES + f""",
kw AS (
  SELECT comment_id, ingested_at,
         list_filter(regexp_extract_all(lower(body), '{_TOKEN}'),
                     lambda t: list_contains(v.terms, t)) AS keywords
  FROM bodies, (SELECT list(term) AS terms FROM language_terms) v
)
SELECT comment_id, ingested_at, keywords, CAST(len(keywords) AS INTEGER) AS n_keywords FROM kw
"""

# sentences: mark each whitespace run after . ! ? with chr(30), split, drop blanks
_SENTENCES = _BODIES + r""",
pieces AS (
  SELECT comment_id, ingested_at,
         string_split(regexp_replace(body, '([.!?])[ \t\n\r\f\v]+', '\1' || chr(30), 'g'), chr(30)) AS parts
  FROM bodies
),
sentences AS (
  SELECT comment_id, ingested_at,
         list_filter(parts, lambda p: NOT regexp_full_match(p, '[ \t\n\r\f\v]*')) AS kept
  FROM pieces
),
numbered AS (
  SELECT comment_id, ingested_at, CAST(generate_subscripts(kept, 1) - 1 AS INTEGER) AS position,
         unnest(kept) AS sentence
  FROM sentences
)
"""

SPLIT_SENTENCES_SQL = _SENTENCES + "SELECT comment_id, ingested_at, position, sentence FROM numbered"

SENTENCE_SENTIMENT_SQL = _SENTENCES + f""",
toks AS (
  SELECT comment_id, ingested_at, position, regexp_extract_all(lower(sentence), '{_TOKEN}') AS t
  FROM numbered
),
words AS (
  SELECT comment_id, ingested_at, position, len(t) AS n, unnest(t) AS tok,
         generate_subscripts(t, 1) AS i, t
  FROM toks
),
weighted AS (
  SELECT w.comment_id, w.ingested_at, w.position, w.n,
         coalesce(l.weight, 0) * CASE WHEN w.i > 1 AND w.t[w.i - 1] IN ('not', 'no', 'never', '''t')
                                      THEN -1 ELSE 1 END AS x
  FROM words w LEFT JOIN sentiment_lexicon l ON l.word = w.tok
)
SELECT t.comment_id, t.ingested_at, t.position, CAST(len(t.t) AS INTEGER) AS n_tokens,
       CAST(CASE WHEN len(t.t) > 70 THEN 2
                 ELSE least(greatest(2 + coalesce(s.total, 0), 0), 4) END AS INTEGER) AS sentence_class
FROM toks t
LEFT JOIN (SELECT comment_id, ingested_at, position, sum(x) AS total FROM weighted GROUP BY ALL) s
  USING (comment_id, ingested_at, position)
"""

LONG_SENTENCE_GUARD_SQL = _SENTENCES + f"""
SELECT comment_id, ingested_at, position, n_tokens, 2 AS sentence_class FROM (
  SELECT comment_id, ingested_at, position,
         CAST(len(regexp_extract_all(lower(sentence), '{_TOKEN}')) AS INTEGER) AS n_tokens
  FROM numbered
) WHERE n_tokens > 70
"""

IMPORT_FUNNEL_COUNTS_SQL = f"""
WITH flags AS (
  SELECT source_table,
         lower(subreddit) IN (SELECT subreddit FROM community_list) AS listed,
         body IS NOT NULL AND len(list_filter(regexp_extract_all(lower(body), '{_TOKEN}'),
                     lambda t: list_contains(v.terms, t))) > 0 AS has_kw,
         author IS NOT NULL AND coalesce({_valid('created_utc')}, false)
             AND coalesce({_valid('score')}, false) AND coalesce({_valid('gilded')}, false) AS valid
  FROM comment_dump, (SELECT list(term) AS terms FROM language_terms) v
)
SELECT source_table, count(*)::BIGINT AS raw_rows,
       count(*) FILTER (WHERE listed)::BIGINT AS listed_rows,
       count(*) FILTER (WHERE listed AND has_kw)::BIGINT AS keyword_rows,
       count(*) FILTER (WHERE listed AND has_kw AND NOT valid)::BIGINT AS invalid_rows,
       count(*) FILTER (WHERE listed AND has_kw AND valid)::BIGINT AS kept_rows
FROM flags GROUP BY source_table
"""

STREAMING_FIRST_ARRIVALS_SQL = """
SELECT DISTINCT d.* FROM comment_dump d
JOIN (SELECT comment_id, min(ingested_at) AS first FROM comment_dump GROUP BY comment_id) m
  ON d.comment_id = m.comment_id AND d.ingested_at = m.first
"""

STREAMING_LATE_COMMENTS_SQL = f"""
SELECT DISTINCT comment_id, ingested_at, CAST(created_utc AS BIGINT) AS created_utc,
       CAST(floor(epoch_us(ingested_at) / 1000000) AS BIGINT) - CAST(created_utc AS BIGINT) AS lateness_seconds
FROM comment_dump
WHERE {_valid('created_utc')}
  AND epoch_us(ingested_at) > (CAST(created_utc AS BIGINT) + 259200) * 1000000
"""
