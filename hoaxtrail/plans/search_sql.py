"""Expected-result SQL (DuckDB dialect) for the search and store jobs.

As in :mod:`hoaxtrail.plans.feed_sql`, these restate the jobs' results from
the raw tables, for the tests to compare against. JSON text columns (a
post, a message value) are left out: their key order and number spelling
may differ while the parsed JSON is the same.
"""

from hoaxtrail.functions.text import STRIPPED_MARKS
from hoaxtrail.plans.feed_sql import BY_TWEET, COLLECTED, NORMALIZED, POST_TABLE_COLUMNS, with_ctes
from hoaxtrail.plans.search_jobs import DEFAULT_AUTHOR, DEFAULT_END, DEFAULT_QUERY, DEFAULT_START
from hoaxtrail.plans.store_jobs import EXAMPLE_ACCOUNTS

_MARKS = STRIPPED_MARKS.replace("'", "''")


def words_sql(expr: str) -> str:
    return f"list_distinct(regexp_extract_all(lower(translate({expr}, '{_MARKS}', '')), '[\\p{{L}}\\p{{N}}]+'))"


def _bound(col: str) -> str:
    return f"""CASE WHEN regexp_full_match({col}, '[0-9]{{12}}') THEN timezone('UTC', strptime({col}, '%Y%m%d%H%M'))
                 WHEN regexp_full_match({col}, '[0-9]{{14}}') THEN timezone('UTC', strptime({col}, '%Y%m%d%H%M%S')) END"""


def _instant(expr: str) -> str:
    return f"try_strptime(substr({expr}, 5), '%b %d %H:%M:%S %z %Y')"


KEYWORD_SEARCH = with_ctes(
    BY_TWEET,
    f"""SELECT tweet_id, body AS text FROM pt
        WHERE len({words_sql("'" + DEFAULT_QUERY + "'")}) > 0
          AND list_has_all({words_sql('body')}, {words_sql("'" + DEFAULT_QUERY + "'")})""",
)

AUTHOR_SEARCH = with_ctes(
    BY_TWEET,
    f"SELECT tweet_id, user_id, screen_name FROM pt WHERE lower(screen_name) = lower('{DEFAULT_AUTHOR}')",
)

TIME_RANGE = with_ctes(
    BY_TWEET,
    f"""SELECT tweet_id, created_utc FROM pt
        WHERE created_utc >= {_bound("'" + DEFAULT_START + "'")} AND created_utc < {_bound("'" + DEFAULT_END + "'")}""",
)

_PAGES = """pg AS (
  SELECT DISTINCT search_id, page_no, page_token, body FROM search_responses
),
results AS (
  SELECT search_id, page_no, (generate_subscripts(els, 1) - 1)::INTEGER AS position, unnest(els) AS post
  FROM (SELECT search_id, page_no, json_extract(body, '$.results[*]') AS els FROM pg
        WHERE json_type(body, '$.results') = 'ARRAY')
)"""

SEARCH_RESULTS = with_ctes(
    _PAGES, "SELECT search_id, page_no, position, json_extract_string(post, '$.id_str') AS tweet_id FROM results"
)

_STATUS = _PAGES + """,
toks AS (SELECT DISTINCT search_id, page_token FROM pg WHERE page_token IS NOT NULL),
status AS (
  SELECT p.search_id, p.page_no,
    CASE WHEN json_type(p.body, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'error'
         WHEN json_extract_string(p.body, '$.next') IS NULL THEN 'last'
         WHEN EXISTS (SELECT 1 FROM toks t WHERE t.search_id = p.search_id
                      AND t.page_token = json_extract_string(p.body, '$.next')) THEN 'continued'
         ELSE 'pending' END AS status,
    CASE WHEN json_type(p.body, '$.results') IS DISTINCT FROM 'ARRAY'
         THEN json_extract_string(p.body, '$.error.message') END AS error_message,
    CASE WHEN json_type(p.body, '$.results') = 'ARRAY' THEN json_array_length(p.body, '$.results')::INTEGER END AS n_results
  FROM pg p
)"""

SEARCH_PAGE_STATUS = with_ctes(_STATUS, "SELECT * FROM status")

SEARCH_PAGE_CHAINS = (
    "WITH RECURSIVE "
    + """pg AS (SELECT DISTINCT search_id, page_no, page_token, json_extract_string(body, '$.next') AS nxt
            FROM search_responses),
r(search_id, page_no, hop) AS (
  SELECT search_id, page_no, 0 FROM pg WHERE page_no = 0 AND page_token IS NULL
  UNION
  SELECT q.search_id, q.page_no, r.hop + 1 FROM r
  JOIN pg p ON p.search_id = r.search_id AND p.page_no = r.page_no
  JOIN pg q ON q.search_id = p.search_id AND q.page_token = p.nxt
  WHERE r.hop < 100000
)
SELECT pg.search_id, pg.page_no, m.hop IS NOT NULL AS reachable, m.hop::INTEGER AS hop
FROM pg LEFT JOIN (SELECT search_id, page_no, min(hop) AS hop FROM r GROUP BY ALL) m USING (search_id, page_no)"""
)

_FEED = _PAGES + f""",
req AS (
  SELECT *, {_bound('from_date')} AS lo, {_bound('to_date')} AS hi,
         {_bound('from_date')} IS NOT NULL AND (to_date IS NULL OR {_bound('to_date')} IS NOT NULL) AS bounds_ok
  FROM search_requests
),
found AS (
  SELECT r.search_id, r.page_no, r.position, json_extract_string(r.post, '$.id_str') AS tweet_id,
         q.kind, q.topic AS req_topic, q.query, q.lo, q.hi,
         {_instant("json_extract_string(r.post, '$.created_at')")} AS instant,
         json_extract_string(r.post, '$.user.screen_name') AS screen_name
  FROM results r JOIN req q USING (search_id) WHERE q.bounds_ok
),
kw AS (
  SELECT search_id, page_no, position, tweet_id, CAST(req_topic AS VARCHAR) AS topic FROM found
  WHERE kind = 'keyword' AND instant >= lo AND (hi IS NULL OR instant < hi)
),
au AS (
  SELECT search_id, page_no, position, tweet_id, '0' AS topic FROM found
  WHERE kind = 'author' AND instant >= lo AND (hi IS NULL OR instant < hi) AND lower(screen_name) = lower(query)
)"""

KEYWORD_FEED_PUBLISH = with_ctes(_FEED, "SELECT * FROM kw")
AUTHOR_FEED_PUBLISH = with_ctes(_FEED, "SELECT * FROM au")
MERGE_FEEDS = with_ctes(_FEED, "SELECT * FROM kw UNION ALL SELECT * FROM au")

SEARCH_COVERAGE = with_ctes(
    _STATUS + _FEED[len(_PAGES) :],
    """SELECT q.search_id, q.kind,
              coalesce(s.n_pages, 0)::BIGINT AS n_pages, coalesce(s.n_error, 0)::BIGINT AS n_error,
              coalesce(s.n_pending, 0)::BIGINT AS n_pending, coalesce(s.n_results, 0)::BIGINT AS n_results,
              CASE WHEN q.bounds_ok THEN coalesce(i.n_in, 0) END::BIGINT AS n_in_range,
              coalesce(s.has_last, FALSE) AND coalesce(s.n_error, 0) = 0 AND coalesce(s.n_pending, 0) = 0 AS complete
       FROM req q
       LEFT JOIN (SELECT search_id, count(*) AS n_pages, count_if(status = 'error') AS n_error,
                         count_if(status = 'pending') AS n_pending, sum(n_results) AS n_results,
                         bool_or(status = 'last') AS has_last FROM status GROUP BY search_id) s USING (search_id)
       LEFT JOIN (SELECT search_id, count(*) AS n_in FROM found
                  WHERE instant >= lo AND (hi IS NULL OR instant < hi) GROUP BY search_id) i USING (search_id)""",
)

CLAIM_SEARCH_YIELD = with_ctes(
    COLLECTED + ",\n" + _FEED,
    """SELECT t.topic,
              (SELECT count(DISTINCT tweet_id) FROM kw WHERE kw.topic = t.topic)::BIGINT AS n_search_posts,
              (SELECT count(DISTINCT tweet_id) FROM p WHERE p.topic = t.topic)::BIGINT AS n_feed_posts,
              (SELECT count(DISTINCT kw.tweet_id) FROM kw JOIN p ON p.topic = kw.topic AND p.tweet_id = kw.tweet_id
               WHERE kw.topic = t.topic)::BIGINT AS n_both
       FROM (SELECT DISTINCT CAST(topic AS VARCHAR) AS topic FROM search_requests WHERE kind = 'keyword') t""",
)

_MERGED = COLLECTED + f""",
merged AS (
  SELECT {POST_TABLE_COLUMNS} FROM p
  UNION ALL
  SELECT {POST_TABLE_COLUMNS} FROM post_store s
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tweet_id = s.tweet_id AND p.topic = s.topic)
)"""

UPSERT_POST_STORE = with_ctes(_MERGED, "SELECT * FROM merged")

SPREAD_FROM_STORE = with_ctes(
    _MERGED,
    """SELECT topic, posted_time, location, count(*)::BIGINT AS n_posts,
              count_if(type = 'retweet')::BIGINT AS n_retweets, count(DISTINCT user_id)::BIGINT AS n_users
       FROM merged WHERE posted_time IS NOT NULL AND location <> '' GROUP BY ALL""",
)

# Every search result as the message that carries it, and the table after all are stored.
_MESSAGES = _FEED + """,
sent AS (SELECT * FROM kw UNION ALL SELECT * FROM au),
feed_messages AS (
  SELECT 0 AS feed_partition, row_number() OVER () AS msg_offset, TIMESTAMPTZ '2000-01-01' AS received_at,
         encode(CAST(json_merge_patch(r.post, json_object('topic', CAST(s.topic AS BIGINT))) AS VARCHAR)) AS value
  FROM sent s JOIN results r USING (search_id, page_no, position)
)"""

_STORED_COLUMNS = POST_TABLE_COLUMNS.replace("url_list, ", "")

SEARCH_TO_STORE = with_ctes(
    _MESSAGES + ",\n" + NORMALIZED,
    f"SELECT {_STORED_COLUMNS} FROM normalized UNION ALL SELECT {_STORED_COLUMNS} FROM post_store",
)

ERASE_ACCOUNTS = "WITH RECURSIVE " + NORMALIZED.strip() + f""",
known AS (
  SELECT tweet_id, user_id, original_status_url AS original,
         json_extract_string(value_text, '$.retweeted_status.user.id_str') AS original_user
  FROM normalized
  UNION ALL SELECT tweet_id, user_id, original_status_url, NULL FROM post_store
),
erased(id) AS (
  SELECT tweet_id FROM known WHERE user_id IN {EXAMPLE_ACCOUNTS}
  UNION SELECT original FROM known WHERE original_user IN {EXAMPLE_ACCOUNTS} AND original IS NOT NULL
  UNION SELECT k.tweet_id FROM known k JOIN erased e ON k.original = e.id
)
SELECT DISTINCT {POST_TABLE_COLUMNS} FROM post_store WHERE tweet_id NOT IN (SELECT id FROM erased)"""

STORE_CHANGES = with_ctes(
    COLLECTED,
    f"""SELECT coalesce(s.tweet_id, p.tweet_id) AS tweet_id, coalesce(s.topic, p.topic) AS topic,
              CASE WHEN s.tweet_id IS NULL THEN 'new' WHEN p.tweet_id IS NULL THEN 'kept'
                   WHEN ({" AND ".join(f"s.{c} IS NOT DISTINCT FROM p.{c}" for c in POST_TABLE_COLUMNS.replace(chr(10), " ").replace(" ", "").split(","))})
                   THEN 'same' ELSE 'changed' END AS change
       FROM post_store s FULL OUTER JOIN p ON p.tweet_id = s.tweet_id AND p.topic = s.topic""",
)
