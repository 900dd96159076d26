"""Reference SQL (DuckDB dialect) for the analysis reports, over views named
after the input tables. Each statement restates a report's definition
independently of the DataFrame code, so tests can compare the two."""

# Mentions: one row per keyword element of each stored comment, carrying the
# legacy comment sentiment (class sum divided, in integers, by the length of
# the comma-joined class text; 2 when there are no classes).
_MENTIONS = """
WITH comments AS (
  SELECT *,
         CASE WHEN sentiment = '' THEN 2
              ELSE CAST(list_sum(list_transform(string_split(sentiment, ','),
                                                lambda x: CAST(x AS BIGINT))) // length(sentiment) AS INTEGER)
         END AS legacy_sentiment,
         CASE WHEN sentiment = '' THEN 2.0
              ELSE list_avg(list_transform(string_split(sentiment, ','), lambda x: CAST(x AS DOUBLE)))
         END AS mean_sentiment,
         CASE WHEN keywordList = '' THEN []::VARCHAR[] ELSE string_split(keywordList, ',') END AS keywords
  FROM comment_store
),
mentions AS (
  SELECT unnest(keywords) AS language, subreddit, author, createdTimestamp AS created_utc,
         score, timesGilded AS gilded, legacy_sentiment AS sentiment, mean_sentiment
  FROM comments
)
"""

EXPLODE_MENTIONS_SQL = _MENTIONS + """
SELECT language, subreddit, author, created_utc, score, gilded, sentiment FROM mentions
"""

COMMENT_SENTIMENT_SQL = _MENTIONS + """
SELECT subreddit, author, createdTimestamp, sentiment, legacy_sentiment, mean_sentiment FROM comments
"""

LANGUAGE_STATS_SQL = _MENTIONS + """
SELECT language, avg(score)::DOUBLE AS avg_score, avg(gilded)::DOUBLE AS avg_gilded,
       avg(sentiment)::DOUBLE AS avg_sentiment
FROM mentions GROUP BY language
"""

LANGUAGE_STATS_TRUE_MEAN_SQL = _MENTIONS + """
SELECT language, avg(score)::DOUBLE AS avg_score, avg(gilded)::DOUBLE AS avg_gilded,
       avg(mean_sentiment)::DOUBLE AS avg_sentiment, count(*)::BIGINT AS mentions
FROM mentions GROUP BY language
"""

_PAIRS = """,
pairs AS (
  SELECT language, subreddit, avg(score)::DOUBLE AS avg_score, avg(gilded)::DOUBLE AS avg_gilded,
         avg(sentiment)::DOUBLE AS avg_sentiment, count(*)::BIGINT AS mentions
  FROM mentions GROUP BY language, subreddit
)
"""

LANGUAGE_SUBREDDIT_STATS_SQL = _MENTIONS + _PAIRS + "SELECT * FROM pairs"

LANGUAGE_SUBREDDIT_STATS_TRUE_MEAN_SQL = _MENTIONS + """
SELECT language, subreddit, avg(score)::DOUBLE AS avg_score, avg(gilded)::DOUBLE AS avg_gilded,
       avg(mean_sentiment)::DOUBLE AS avg_sentiment, count(*)::BIGINT AS mentions
FROM mentions GROUP BY language, subreddit
"""

FILTER_MIN_SUPPORT_SQL = _MENTIONS + _PAIRS + "SELECT * FROM pairs WHERE mentions >= 40"

MOST_HATED_PER_SUBREDDIT_SQL = _MENTIONS + _PAIRS + """
SELECT subreddit, arg_min(language, (avg_sentiment, language)) AS language, min(avg_sentiment) AS avg_sentiment
FROM pairs WHERE mentions >= 40 GROUP BY subreddit
"""

MOST_LOVED_PER_SUBREDDIT_SQL = _MENTIONS + _PAIRS + """
SELECT p.subreddit, min(p.language) AS language, max(p.avg_sentiment) AS avg_sentiment
FROM pairs p
JOIN (SELECT subreddit, max(avg_sentiment) AS best FROM pairs WHERE mentions >= 40 GROUP BY subreddit) b
  ON p.subreddit = b.subreddit AND p.avg_sentiment = b.best
WHERE p.mentions >= 40
GROUP BY p.subreddit
"""

CROSS_COMMUNITY_PAIRS_SQL = _MENTIONS + _PAIRS + """
SELECT * FROM pairs
WHERE (language = 'c++' AND subreddit = 'java') OR (language = 'java' AND subreddit = 'cpp')
"""

FILTER_LANGUAGE_COHORT_SQL = _MENTIONS + """
SELECT language, subreddit, author, created_utc, score, gilded, sentiment FROM mentions
WHERE language IN (SELECT term FROM language_terms WHERE cohort = 'new')
"""

LANGUAGES_BY_SENTIMENT_SQL = _MENTIONS + """
SELECT CAST(row_number() OVER (ORDER BY avg(sentiment) DESC, language) AS INTEGER) AS position,
       language, avg(sentiment)::DOUBLE AS avg_sentiment
FROM mentions GROUP BY language
"""

TOP_LANGUAGES_SQL = "SELECT * FROM (" + LANGUAGES_BY_SENTIMENT_SQL + ") WHERE position <= 10"

LANGUAGE_ACROSS_SUBREDDITS_SQL = _MENTIONS + _PAIRS + """
SELECT CAST(row_number() OVER (ORDER BY avg_sentiment, subreddit) AS INTEGER) AS position,
       subreddit, avg_sentiment AS sentiment
FROM pairs WHERE language = 'scala'
"""

SUBREDDIT_VIEW_OF_LANGUAGES_SQL = _MENTIONS + _PAIRS + """
SELECT CAST(row_number() OVER (ORDER BY avg_sentiment, language) AS INTEGER) AS position,
       language, avg_sentiment AS sentiment
FROM pairs WHERE subreddit = 'scala'
"""

DEEP_DIVE_BARS_SQL = _MENTIONS + _PAIRS + """
SELECT 'view_of_scala' AS chart,
       CAST(row_number() OVER (ORDER BY avg_sentiment, subreddit) AS INTEGER) AS position,
       subreddit AS label, avg_sentiment AS sentiment
FROM pairs WHERE language = 'scala'
UNION ALL
SELECT 'scala_view_of' AS chart,
       CAST(row_number() OVER (ORDER BY avg_sentiment, language) AS INTEGER) AS position,
       language AS label, avg_sentiment AS sentiment
FROM pairs WHERE subreddit = 'scala'
"""

_UTC_MONTH = "strftime(make_timestamp(created_utc * 1000000), '%Y-%m')"

MONTH_BUCKET_SQL = """
SELECT DISTINCT createdTimestamp, strftime(make_timestamp(createdTimestamp * 1000000), '%Y-%m') AS month
FROM comment_store
"""

MONTHLY_SENTIMENT_SQL = _MENTIONS + f"""
SELECT language, {_UTC_MONTH} AS time, avg(sentiment)::DOUBLE AS sentiment
FROM mentions WHERE language IN ('c', 'c++', 'java', 'python')
GROUP BY ALL
"""

COHORT_MONTHLY_SENTIMENT_SQL = _MENTIONS + f"""
SELECT t.cohort, m.language, {_UTC_MONTH} AS time, avg(m.sentiment)::DOUBLE AS sentiment
FROM mentions m JOIN language_terms t ON m.language = t.term
WHERE t.cohort IS NOT NULL
GROUP BY ALL
"""

TREND_SERIES_SQL = (
    "SELECT chart, series,"
    " CAST(row_number() OVER (PARTITION BY chart, series ORDER BY time) AS INTEGER) AS position,"
    " time, sentiment FROM ("
    " SELECT CASE cohort WHEN 'old' THEN 'old_languages' WHEN 'std' THEN 'std_languages'"
    " WHEN 'new' THEN 'new_languages' END AS chart, language AS series, time, sentiment"
    " FROM (" + COHORT_MONTHLY_SENTIMENT_SQL + "))"
)

PAIR_STATS_WITH_TOTALS_SQL = _MENTIONS + """
SELECT language, subreddit, count(*)::BIGINT AS mentions, avg(sentiment)::DOUBLE AS avg_sentiment
FROM mentions GROUP BY ROLLUP (language, subreddit)
"""

LANGUAGE_SENTIMENT_SPREAD_SQL = _MENTIONS + """
SELECT language, count(*)::BIGINT AS mentions, stddev_pop(sentiment)::DOUBLE AS stddev_sentiment,
       min(sentiment)::INTEGER AS min_sentiment, max(sentiment)::INTEGER AS max_sentiment,
       avg(CASE WHEN sentiment < 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS negative_share,
       avg(CASE WHEN sentiment > 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_share
FROM mentions GROUP BY language
"""

GILDED_SHARE_PER_LANGUAGE_SQL = _MENTIONS + """
SELECT language, count(*)::BIGINT AS mentions,
       count(*) FILTER (WHERE gilded > 0)::BIGINT AS gilded_mentions,
       (count(*) FILTER (WHERE gilded > 0))::DOUBLE / count(*) AS gilded_share,
       avg(score) FILTER (WHERE gilded > 0)::DOUBLE AS avg_score_gilded
FROM mentions GROUP BY language
"""

SCORE_WEIGHTED_LANGUAGE_SENTIMENT_SQL = _MENTIONS + """
SELECT language, count(*)::BIGINT AS mentions, sum(greatest(score, 0))::BIGINT AS total_weight,
       CASE WHEN sum(greatest(score, 0)) = 0 THEN NULL
            ELSE sum(greatest(score, 0) * sentiment)::DOUBLE / sum(greatest(score, 0)) END AS weighted_sentiment
FROM mentions GROUP BY language
"""

LANGUAGE_MENTION_COUNTS_SQL = """
WITH c AS (
  SELECT row_number() OVER () AS rid, subreddit,
         CASE WHEN keywordList = '' THEN []::VARCHAR[] ELSE string_split(keywordList, ',') END AS keywords
  FROM comment_store
), m AS (SELECT rid, subreddit, unnest(keywords) AS language FROM c)
SELECT language, count(*)::BIGINT AS mentions, count(DISTINCT rid)::BIGINT AS comments,
       count(DISTINCT subreddit)::BIGINT AS subreddits
FROM m GROUP BY language
"""

SUBREDDIT_LANGUAGE_SHARE_SQL = _MENTIONS + """
SELECT subreddit, language, count(*)::BIGINT AS mentions,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY subreddit) AS share
FROM mentions GROUP BY subreddit, language
"""

SUBREDDIT_SENTIMENT_SUMMARY_SQL = _MENTIONS + """
SELECT subreddit, count(*)::BIGINT AS comments, avg(legacy_sentiment)::DOUBLE AS avg_sentiment,
       avg(score)::DOUBLE AS avg_score, count(*) FILTER (WHERE timesGilded > 0)::BIGINT AS gilded_comments
FROM comments GROUP BY subreddit
"""

SENTENCE_CLASS_HISTOGRAM_SQL = """
WITH c AS (
  SELECT CASE WHEN keywordList = '' THEN []::VARCHAR[] ELSE string_split(keywordList, ',') END AS keywords,
         CASE WHEN sentiment = '' THEN []::INTEGER[]
              ELSE list_transform(string_split(sentiment, ','), lambda x: CAST(x AS INTEGER)) END AS classes
  FROM comment_store
), m AS (SELECT unnest(keywords) AS language, classes FROM c)
SELECT language, sentence_class, count(*)::BIGINT AS sentences
FROM (SELECT language, unnest(classes) AS sentence_class FROM m)
GROUP BY ALL
"""

CO_MENTIONED_LANGUAGES_SQL = _MENTIONS + """,
distinct_kw AS (
  SELECT row_number() OVER () AS rid, list_distinct(keywords) AS kws, legacy_sentiment FROM comments
), pairs AS (
  SELECT a.rid, a.language AS language_a, b.language AS language_b, a.legacy_sentiment
  FROM (SELECT rid, unnest(kws) AS language, legacy_sentiment FROM distinct_kw) a
  JOIN (SELECT rid, unnest(kws) AS language FROM distinct_kw) b ON a.rid = b.rid AND a.language < b.language
)
SELECT language_a, language_b, count(*)::BIGINT AS comments, avg(legacy_sentiment)::DOUBLE AS avg_sentiment
FROM pairs GROUP BY ALL
"""

DISTINCT_AUTHORS_PER_LANGUAGE_SQL = _MENTIONS + """
SELECT language, count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END)::BIGINT AS authors
FROM mentions GROUP BY language
"""

TOP_AUTHORS_PER_LANGUAGE_SQL = _MENTIONS + """
SELECT language, rank, author, mentions FROM (
  SELECT language, author, count(*)::BIGINT AS mentions,
         CAST(row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, author) AS INTEGER) AS rank
  FROM mentions WHERE author <> '[deleted]' GROUP BY language, author
) WHERE rank <= 5
"""

MONTHLY_MENTION_VOLUME_SQL = _MENTIONS + f"""
SELECT language, time, count(*)::BIGINT AS mentions,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY time) AS share
FROM (SELECT language, {_UTC_MONTH} AS time FROM mentions) GROUP BY language, time
"""

MONTHLY_SENTIMENT_MOVING_AVERAGE_SQL = _MENTIONS + f""",
monthly AS (
  SELECT language, {_UTC_MONTH} AS time, count(*) AS n, sum(sentiment) AS s FROM mentions GROUP BY ALL
), idx AS (
  SELECT *, CAST(substr(time, 1, 4) AS INTEGER) * 12 + CAST(substr(time, 6, 2) AS INTEGER) AS m FROM monthly
)
SELECT a.language, a.time, sum(b.n)::BIGINT AS mentions_3m, sum(b.s)::DOUBLE / sum(b.n) AS sentiment_3m
FROM idx a JOIN idx b ON a.language = b.language AND b.m BETWEEN a.m - 2 AND a.m
GROUP BY a.language, a.time
"""

MONTHLY_SENTIMENT_CHANGE_SQL = _MENTIONS + f""",
monthly AS (
  SELECT language, {_UTC_MONTH} AS time, avg(sentiment)::DOUBLE AS sentiment FROM mentions GROUP BY ALL
)
SELECT language, time, sentiment,
       lag(time) OVER (PARTITION BY language ORDER BY time) AS prev_time,
       sentiment - lag(sentiment) OVER (PARTITION BY language ORDER BY time) AS change
FROM monthly
"""

MONTHLY_LANGUAGE_RANK_SQL = _MENTIONS + f"""
SELECT time, rank, language, mentions FROM (
  SELECT time, language, count(*)::BIGINT AS mentions,
         CAST(row_number() OVER (PARTITION BY time ORDER BY count(*) DESC, language) AS INTEGER) AS rank
  FROM (SELECT language, {_UTC_MONTH} AS time FROM mentions) GROUP BY time, language
) WHERE rank <= 10
"""

STORED_TABLE_INVENTORY_SQL = """
WITH g AS (
  SELECT table_name, subreddit, author, createdTimestamp, score, timesGilded, keywordList, sentiment,
         count(*) AS n
  FROM comment_store GROUP BY ALL
)
SELECT table_name, sum(n)::BIGINT AS comments,
       sum(n * CASE WHEN keywordList = '' THEN 0 ELSE len(string_split(keywordList, ',')) END)::BIGINT AS mentions,
       min(createdTimestamp) AS first_created, max(createdTimestamp) AS last_created,
       sum(n - 1)::BIGINT AS duplicate_rows
FROM g GROUP BY table_name
"""

VALIDATE_STORED_COMMENTS_SQL = """
SELECT * FROM (
  SELECT *,
         CASE WHEN subreddit NOT IN (SELECT subreddit FROM community_list) THEN 'unknown_subreddit'
              WHEN keywordList = '' THEN 'empty_keywords'
              WHEN NOT list_has_all((SELECT list(term) FROM language_terms),
                                    string_split(keywordList, ',')) THEN 'unknown_keyword'
              WHEN sentiment <> '' AND NOT regexp_full_match(sentiment, '[0-4](,[0-4])*') THEN 'bad_class'
         END AS reason
  FROM comment_store
) WHERE reason IS NOT NULL
"""
