"""Expected-result SQL (DuckDB dialect) for the feed and spread jobs.

These statements restate what the jobs compute, straight from the raw
tables registered as views under their own names. The tests run them in
DuckDB and compare with the Spark jobs. They are a check, not a code path.
"""

from hoaxtrail.functions.schema import US_STATE_CODES

_STATES = ", ".join(f"('{name}', '{code}')" for name, code in US_STATE_CODES.items())

# One row per record whose value is valid UTF-8 holding one JSON object.
FEED_OBJECTS = """
feed_rec AS (
  SELECT DISTINCT feed_partition, msg_offset, received_at, value FROM feed_messages
),
feed_txt AS (
  SELECT feed_partition, msg_offset, received_at, value, try(decode(value)) AS t FROM feed_rec
),
feed_obj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND NOT starts_with(t, chr(65279)) AND json_valid(t)
                 THEN json_type(t) = 'OBJECT' ELSE FALSE END AS is_object
  FROM feed_txt
),
feed_json AS (
  SELECT *, CASE WHEN is_object THEN CAST(t AS JSON) END AS jt FROM feed_obj
)"""

# Every record with the fields a post must carry, and its reject reason.
FEED_CHECKED = FEED_OBJECTS + """,
feed_fields AS (
  SELECT feed_partition, msg_offset, received_at, value, jt AS t, is_object,
    json_extract_string(jt, '$.id_str') AS id_str,
    json_extract_string(jt, '$.text') AS text_,
    json_extract_string(jt, '$.topic') AS topic_,
    json_extract_string(jt, '$.user.id_str') AS user_id_
  FROM feed_json
),
feed_checked AS (
  SELECT *, CASE WHEN NOT is_object THEN 'id_str' WHEN id_str IS NULL THEN 'id_str'
                 WHEN text_ IS NULL THEN 'text' WHEN topic_ IS NULL THEN 'topic'
                 WHEN user_id_ IS NULL THEN 'user.id_str' END AS reject_reason
  FROM feed_fields
)"""

# The valid records flattened to the post table's fourteen columns.
NORMALIZED = FEED_CHECKED + f""",
us_states(region, code) AS (VALUES {_STATES}),
feed_valid AS (
  SELECT *, json_extract(t, '$.user.derived.locations[0]') AS loc,
         json_extract(t, '$.user.derived.locations[0].geo.coordinates') AS coords,
         json_extract_string(t, '$.created_at') AS created_at
  FROM feed_checked WHERE reject_reason IS NULL
),
normalized AS (
  SELECT v.feed_partition, v.msg_offset, v.received_at, v.created_at,
    v.id_str AS tweet_id,
    v.text_ AS body,
    json_extract_string(v.loc, '$.country_code') AS country_code,
    CASE WHEN json_type(v.coords) = 'ARRAY' AND json_array_length(v.coords) = 2
              AND json_type(v.coords, '$[0]') NOT IN ('NULL') AND json_type(v.coords, '$[1]') NOT IN ('NULL')
         THEN json_extract_string(v.coords, '$[0]') || ' ' || json_extract_string(v.coords, '$[1]')
         ELSE '0 0' END AS geo_coordinates,
    coalesce(array_to_string(list_filter(list_transform(
        CASE WHEN json_type(v.t, '$.entities.hashtags') = 'ARRAY'
             THEN json_extract(v.t, '$.entities.hashtags[*]') END,
        lambda h: CASE WHEN json_type(h) = 'OBJECT' THEN json_extract_string(h, '$.text')
                  WHEN json_type(h) = 'NULL' THEN NULL ELSE json_extract_string(h, '$') END),
        lambda x: x IS NOT NULL), ','), '') AS hashtags,
    coalesce(s.code, '') AS location,
    CASE WHEN json_type(v.t, '$.retweeted_status') = 'OBJECT'
         THEN json_extract_string(v.t, '$.retweeted_status.id_str') END AS original_status_url,
    CASE WHEN try_strptime(substr(v.created_at, 5), '%b %d %H:%M:%S %z %Y') IS NOT NULL
         THEN strftime(try_strptime(substr(v.created_at, 5, 7) || right(v.created_at, 4), '%b %d %Y'), '%Y-%m-%d')
         END AS posted_time,
    json_extract_string(v.t, '$.retweet_count') AS retweet_count,
    CAST(NULL AS VARCHAR) AS status_url,
    v.topic_ AS topic,
    CASE WHEN json_type(v.t, '$.retweeted_status') = 'OBJECT' THEN 'retweet' ELSE 'post' END AS type,
    CASE WHEN json_type(v.t, '$.entities.urls') IS NOT NULL AND json_type(v.t, '$.entities.urls') <> 'NULL'
         THEN CAST(json_extract(v.t, '$.entities.urls') AS VARCHAR) END AS url_list,
    v.user_id_ AS user_id,
    try_strptime(substr(v.created_at, 5), '%b %d %H:%M:%S %z %Y') AS created_utc,
    json_extract_string(v.t, '$.user.screen_name') AS screen_name,
    json_extract_string(v.t, '$.lang') AS lang,
    v.t AS value_text
  FROM feed_valid v LEFT JOIN us_states s ON s.region = json_extract_string(v.loc, '$.region')
)"""

# The collected posts: latest delivery per (topic, tweet_id).
COLLECTED = NORMALIZED + """,
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, tweet_id
                                 ORDER BY received_at DESC, msg_offset DESC, feed_partition DESC) AS rn
    FROM normalized) WHERE rn = 1
)"""


# The collected posts one per tweet id: latest delivery over all topics.
BY_TWEET = NORMALIZED + """,
pt AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id
                                 ORDER BY received_at DESC, msg_offset DESC, feed_partition DESC) AS rn
    FROM normalized) WHERE rn = 1
)"""

POST_TABLE_COLUMNS = """tweet_id, body, country_code, geo_coordinates, hashtags, location, original_status_url,
              posted_time, retweet_count, status_url, topic, type, url_list, user_id"""


def with_ctes(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select


VALIDATE_POSTS = with_ctes(
    FEED_CHECKED,
    "SELECT feed_partition, msg_offset, reject_reason IS NULL AS valid, reject_reason FROM feed_checked",
)

FEED_QUALITY_REPORT = with_ctes(
    FEED_CHECKED,
    """SELECT coalesce(reject_reason, 'valid') AS outcome, count(*)::BIGINT AS n_records,
              count(*) / sum(count(*)) OVER () AS share
       FROM feed_checked GROUP BY 1""",
)

NORMALIZE_POSTS = with_ctes(
    NORMALIZED,
    """SELECT feed_partition, msg_offset, tweet_id, body, country_code, geo_coordinates, hashtags,
              location, original_status_url, posted_time, retweet_count, status_url, topic, type,
              url_list, user_id FROM normalized""",
)

LATEST_POSTS = with_ctes(
    NORMALIZED,
    """SELECT tweet_id, body, country_code, geo_coordinates, hashtags, location, original_status_url,
              posted_time, retweet_count, status_url, topic, type, url_list, user_id
       FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id
                        ORDER BY received_at DESC, msg_offset DESC, feed_partition DESC) AS rn
             FROM normalized) WHERE rn = 1""",
)

DUPLICATE_DELIVERIES = with_ctes(
    FEED_CHECKED,
    """SELECT id_str AS tweet_id, count(*)::BIGINT AS n_records, count(DISTINCT topic_)::BIGINT AS n_topics,
              count(DISTINCT value)::BIGINT AS n_values, min(received_at) AS first_received,
              max(received_at) AS last_received
       FROM feed_checked WHERE reject_reason IS NULL GROUP BY id_str HAVING count(*) > 1""",
)

_MEASURES = """count(*)::BIGINT AS n_posts, count_if(type = 'retweet')::BIGINT AS n_retweets,
              count(DISTINCT user_id)::BIGINT AS n_users"""

SPREAD_BY_STATE_DAY = with_ctes(
    COLLECTED,
    f"""SELECT topic, posted_time, location, {_MEASURES}
        FROM p WHERE posted_time IS NOT NULL AND location <> '' GROUP BY topic, posted_time, location""",
)

SPREAD_BY_COUNTRY = with_ctes(
    COLLECTED,
    f"""SELECT topic, country_code, {_MEASURES}
        FROM p WHERE country_code IS NOT NULL AND country_code <> '' GROUP BY topic, country_code""",
)

SPREAD_BY_STATE = with_ctes(
    COLLECTED,
    f"SELECT topic, location, {_MEASURES} FROM p WHERE location <> '' GROUP BY topic, location",
)

SPREAD_BY_POINT = with_ctes(
    COLLECTED,
    f"SELECT topic, geo_coordinates, {_MEASURES} FROM p WHERE geo_coordinates <> '0 0' GROUP BY topic, geo_coordinates",
)

SPREAD_BY_COUNTRY_DAY = with_ctes(
    COLLECTED,
    f"""SELECT topic, posted_time, country_code, {_MEASURES} FROM p
        WHERE posted_time IS NOT NULL AND country_code IS NOT NULL AND country_code <> ''
        GROUP BY topic, posted_time, country_code""",
)

SPREAD_TIMELINE = with_ctes(
    COLLECTED,
    f"""SELECT *, sum(n_posts) OVER (PARTITION BY topic ORDER BY posted_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cum_posts
        FROM (SELECT topic, posted_time, {_MEASURES} FROM p WHERE posted_time IS NOT NULL
              GROUP BY topic, posted_time)""",
)

SPREAD_EDGES = with_ctes(
    COLLECTED,
    """SELECT r.topic, o.user_id AS original_user_id, r.user_id AS retweeter_user_id, count(*)::BIGINT AS n_retweets
       FROM p r LEFT JOIN p o ON o.topic = r.topic AND o.tweet_id = r.original_status_url
       WHERE r.type = 'retweet' GROUP BY ALL""",
)

RETWEET_RATIO_BY_STATE = with_ctes(
    COLLECTED,
    """SELECT topic, location, count(*)::BIGINT AS n_posts, count_if(type = 'retweet')::BIGINT AS n_retweets,
              count_if(type = 'retweet') / count(*) AS retweet_share
       FROM p WHERE location <> '' GROUP BY topic, location""",
)

TOP_AUTHOR_SHARE = with_ctes(
    COLLECTED,
    """SELECT topic, n_posts, user_id AS top_user_id, top_posts, top_posts / n_posts AS share FROM (
         SELECT topic, user_id, count(*)::BIGINT AS top_posts,
                sum(count(*)) OVER (PARTITION BY topic)::BIGINT AS n_posts,
                row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, user_id) AS rn
         FROM p GROUP BY topic, user_id) WHERE rn = 1""",
)

CLAIM_SPREAD_SUMMARY = with_ctes(
    COLLECTED,
    f"""SELECT topic, {_MEASURES}, min(posted_time) AS first_day, max(posted_time) AS last_day,
               count(DISTINCT posted_time)::BIGINT AS n_days,
               count(DISTINCT CASE WHEN location <> '' THEN location END)::BIGINT AS n_states
        FROM p GROUP BY topic""",
)

CLAIM_PEAK_DAY = with_ctes(
    COLLECTED,
    """SELECT topic, posted_time AS peak_day, n_posts FROM (
         SELECT topic, posted_time, count(*)::BIGINT AS n_posts,
                row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, posted_time) AS rn
         FROM p WHERE posted_time IS NOT NULL GROUP BY topic, posted_time) WHERE rn = 1""",
)


def _top(group: str, k: int, count_name: str = "n_posts", extra_filter: str = "TRUE") -> str:
    return f"""SELECT topic, rn::INTEGER AS rank, {group}, {count_name} FROM (
         SELECT topic, {group}, count(*)::BIGINT AS {count_name},
                row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, {group}) AS rn
         FROM p WHERE {extra_filter} GROUP BY topic, {group}) WHERE rn <= {k}"""


TOP_STATES_PER_CLAIM = with_ctes(COLLECTED, _top("location", 3, extra_filter="location <> ''"))

_TAGS = """tags AS (
  SELECT DISTINCT topic, tweet_id, lower(tag) AS hashtag
  FROM p, unnest(string_split(hashtags, ',')) AS u(tag) WHERE tag <> ''
)"""

TOP_HASHTAGS_PER_CLAIM = with_ctes(
    COLLECTED + ",\n" + _TAGS,
    """SELECT topic, rn::INTEGER AS rank, hashtag, n_posts FROM (
         SELECT topic, hashtag, count(*)::BIGINT AS n_posts,
                row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, hashtag) AS rn
         FROM tags GROUP BY topic, hashtag) WHERE rn <= 10""",
)

HASHTAG_COOCCURRENCE = with_ctes(
    COLLECTED + ",\n" + _TAGS,
    """SELECT a.topic, a.hashtag AS tag_a, b.hashtag AS tag_b, count(*)::BIGINT AS n_posts
       FROM tags a JOIN tags b ON a.topic = b.topic AND a.tweet_id = b.tweet_id AND a.hashtag < b.hashtag
       GROUP BY ALL""",
)

TOP_RETWEETED_POSTS = with_ctes(
    COLLECTED,
    """SELECT topic, rn::INTEGER AS rank, original_status_url AS original_id, n_retweets, n_retweeters FROM (
         SELECT topic, original_status_url, count(*)::BIGINT AS n_retweets,
                count(DISTINCT user_id)::BIGINT AS n_retweeters,
                row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, original_status_url) AS rn
         FROM p WHERE type = 'retweet' AND original_status_url IS NOT NULL
         GROUP BY topic, original_status_url) WHERE rn <= 10""",
)

TOP_SPREADERS_PER_CLAIM = with_ctes(
    COLLECTED,
    """SELECT topic, rn::INTEGER AS rank, user_id, n_retweets_received FROM (
         SELECT r.topic, o.user_id, count(*)::BIGINT AS n_retweets_received,
                row_number() OVER (PARTITION BY r.topic ORDER BY count(*) DESC, o.user_id) AS rn
         FROM p r JOIN p o ON o.topic = r.topic AND o.tweet_id = r.original_status_url
         WHERE r.type = 'retweet' GROUP BY r.topic, o.user_id) WHERE rn <= 10""",
)

RETWEET_CASCADES = with_ctes(
    COLLECTED,
    """SELECT r.topic, r.original_status_url AS original_id, count(*)::BIGINT AS n_retweets,
              count(DISTINCT r.user_id)::BIGINT AS n_retweeters, min(r.posted_time) AS first_day,
              max(r.posted_time) AS last_day,
              bool_or(EXISTS (SELECT 1 FROM p o WHERE o.topic = r.topic AND o.tweet_id = r.original_status_url)) AS collected
       FROM p r WHERE r.type = 'retweet' AND r.original_status_url IS NOT NULL GROUP BY ALL""",
)

CLAIM_REACH_BY_DAY = with_ctes(
    COLLECTED,
    """SELECT d.topic, d.posted_time,
              (SELECT count(*) FROM (SELECT user_id, min(posted_time) AS f FROM p q
                                     WHERE q.topic = d.topic AND q.posted_time IS NOT NULL GROUP BY user_id)
               WHERE f = d.posted_time)::BIGINT AS n_new_users,
              (SELECT count(DISTINCT user_id) FROM p q
               WHERE q.topic = d.topic AND q.posted_time <= d.posted_time)::BIGINT AS cum_users
       FROM (SELECT DISTINCT topic, posted_time FROM p WHERE posted_time IS NOT NULL) d""",
)

TOPIC_USER_OVERLAP = with_ctes(
    COLLECTED,
    """SELECT a.topic AS topic_a, b.topic AS topic_b, count(*)::BIGINT AS n_shared,
              count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS jaccard
       FROM (SELECT DISTINCT topic, user_id FROM p) a
       JOIN (SELECT DISTINCT topic, user_id FROM p) b ON a.user_id = b.user_id AND a.topic < b.topic
       JOIN (SELECT topic, count(DISTINCT user_id) AS n FROM p GROUP BY topic) na ON na.topic = a.topic
       JOIN (SELECT topic, count(DISTINCT user_id) AS n FROM p GROUP BY topic) nb ON nb.topic = b.topic
       GROUP BY a.topic, b.topic""",
)

CROSS_CLAIM_USERS = with_ctes(
    COLLECTED,
    """SELECT user_id, count(DISTINCT topic)::BIGINT AS n_topics, count(*)::BIGINT AS n_posts
       FROM p GROUP BY user_id HAVING count(DISTINCT topic) >= 2""",
)

LINKED_DOMAINS_PER_CLAIM = with_ctes(
    COLLECTED,
    """SELECT topic, domain, count(*)::BIGINT AS n_links, count(DISTINCT tweet_id)::BIGINT AS n_posts FROM (
         SELECT topic, tweet_id,
                lower(regexp_extract(coalesce(json_extract_string(u, '$.expanded_url'),
                                              json_extract_string(u, '$.url')), '://([^/?#:]*)', 1)) AS domain,
                coalesce(json_extract_string(u, '$.expanded_url'), json_extract_string(u, '$.url')) AS address
         FROM p, unnest(json_extract(url_list, '$[*]')) AS x(u) WHERE url_list IS NOT NULL)
       WHERE address IS NOT NULL AND address LIKE '%://%' GROUP BY topic, domain""",
)

POSTING_HOUR_PROFILE = with_ctes(
    COLLECTED,
    """SELECT topic, CAST(substr(created_at, 12, 2) AS INTEGER) AS hour, count(*)::BIGINT AS n_posts
       FROM p WHERE posted_time IS NOT NULL GROUP BY ALL""",
)

STATE_SHARE_BY_CLAIM = with_ctes(
    COLLECTED,
    """SELECT topic, location, count(*)::BIGINT AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
       FROM p WHERE location <> '' GROUP BY topic, location""",
)

SPREAD_ROLLUP_PLACE = with_ctes(
    COLLECTED,
    """SELECT topic, CASE grouping(topic, country_code, location) WHEN 0 THEN 'state' WHEN 1 THEN 'country'
                          ELSE 'topic' END AS level,
              country_code, location, count(*)::BIGINT AS n_posts, count(DISTINCT user_id)::BIGINT AS n_users
       FROM p WHERE country_code IS NOT NULL AND country_code <> ''
       GROUP BY ROLLUP (topic, country_code, location) HAVING grouping(topic) = 0""",
)

MONTHLY_SPREAD = with_ctes(
    COLLECTED,
    """SELECT m.topic, m.month, m.n_posts, coalesce(q.n_posts, 0)::BIGINT AS prev_posts,
              (m.n_posts - coalesce(q.n_posts, 0))::BIGINT AS change
       FROM (SELECT topic, substr(posted_time, 1, 7) AS month, count(*)::BIGINT AS n_posts FROM p
             WHERE posted_time IS NOT NULL GROUP BY ALL) m
       LEFT JOIN (SELECT topic, substr(posted_time, 1, 7) AS month, count(*)::BIGINT AS n_posts FROM p
                  WHERE posted_time IS NOT NULL GROUP BY ALL) q
         ON q.topic = m.topic AND q.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')""",
)

COLLECTION_LAG = with_ctes(
    COLLECTED,
    """SELECT topic, count(*)::BIGINT AS n_posts, min(lag)::INTEGER AS min_lag,
              quantile_disc(lag, 0.5)::INTEGER AS median_lag, max(lag)::INTEGER AS max_lag
       FROM (SELECT topic, date_diff('day', CAST(posted_time AS DATE),
                                     CAST(timezone('UTC', received_at) AS DATE)) AS lag
             FROM p WHERE posted_time IS NOT NULL) GROUP BY topic""",
)

CLAIM_FIRST_POSTS = with_ctes(
    COLLECTED,
    """SELECT topic, tweet_id, user_id, created_utc FROM (
         SELECT *, min(created_utc) OVER (PARTITION BY topic) AS first_utc FROM p WHERE created_utc IS NOT NULL)
       WHERE created_utc = first_utc""",
)

INGEST_POST_STREAM = with_ctes(NORMALIZED, f"SELECT {POST_TABLE_COLUMNS} FROM normalized")

STREAM_LATEST_POSTS = with_ctes(COLLECTED, f"SELECT {POST_TABLE_COLUMNS} FROM p")

STREAM_SPREAD_COUNTS = SPREAD_BY_STATE_DAY

STREAM_HOURLY_TOPIC_COUNTS = with_ctes(
    COLLECTED,
    """SELECT topic, date_trunc('hour', created_utc) AS window_start, count(*)::BIGINT AS n_posts,
              count(DISTINCT user_id)::BIGINT AS n_users
       FROM p WHERE created_utc IS NOT NULL GROUP BY ALL""",
)

STREAM_ARRIVAL_COUNTS = with_ctes(
    FEED_CHECKED,
    """SELECT date_trunc('hour', received_at) AS window_start,
              CASE WHEN reject_reason IS NULL THEN topic_ END AS topic, count(*)::BIGINT AS n_records
       FROM feed_checked GROUP BY ALL""",
)

CLAIM_VELOCITY = with_ctes(
    COLLECTED,
    """SELECT topic, hour_offset, n_posts,
              sum(n_posts) OVER (PARTITION BY topic ORDER BY hour_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cum_posts
       FROM (SELECT topic, hour_offset, count(*)::BIGINT AS n_posts FROM (
               SELECT topic, CAST(floor((epoch_us(created_utc) - epoch_us(min(created_utc) OVER (PARTITION BY topic)))
                                        / 3600000000) AS INTEGER) AS hour_offset
               FROM p WHERE created_utc IS NOT NULL)
             WHERE hour_offset < 48 GROUP BY topic, hour_offset)""",
)

CLAIM_LANGUAGE_MIX = with_ctes(
    COLLECTED,
    """SELECT topic, lang, count(*)::BIGINT AS n_posts, count(DISTINCT user_id)::BIGINT AS n_users,
              count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
       FROM p GROUP BY topic, lang""",
)

COORDINATED_RETWEETERS = with_ctes(
    BY_TWEET,
    """SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT a.original_status_url)::BIGINT AS n_originals
       FROM pt a JOIN pt b ON a.original_status_url = b.original_status_url AND a.user_id < b.user_id
            AND abs(epoch(a.created_utc) - epoch(b.created_utc)) <= 600
       GROUP BY ALL""",
)

POST_HISTORY = with_ctes(
    NORMALIZED,
    f"""SELECT {POST_TABLE_COLUMNS}, version, received_at AS valid_from,
              lead(received_at) OVER (PARTITION BY topic, tweet_id ORDER BY version) AS valid_to
       FROM (SELECT *, (row_number() OVER w)::INTEGER AS version
             FROM (SELECT *, row({POST_TABLE_COLUMNS}) AS state, lag(row({POST_TABLE_COLUMNS})) OVER w AS before,
                          row_number() OVER w AS place
                   FROM normalized WINDOW w AS (PARTITION BY topic, tweet_id ORDER BY received_at, msg_offset, feed_partition))
             WHERE place = 1 OR state IS DISTINCT FROM before
             WINDOW w AS (PARTITION BY topic, tweet_id ORDER BY received_at, msg_offset, feed_partition))""",
)

CLAIM_WAVES = with_ctes(
    COLLECTED,
    """SELECT topic, wave, min(created_utc) AS start_utc, max(created_utc) AS end_utc, count(*)::BIGINT AS n_posts,
              count(DISTINCT user_id)::BIGINT AS n_users,
              count(DISTINCT CASE WHEN wave = first_wave THEN user_id END)::BIGINT AS n_new_users
       FROM (SELECT *, min(wave) OVER (PARTITION BY topic, user_id) AS first_wave
             FROM (SELECT *, (1 + sum(late) OVER (PARTITION BY topic ORDER BY created_utc))::INTEGER AS wave
                   FROM (SELECT *, coalesce(epoch(created_utc) - epoch(lag(created_utc)
                                   OVER (PARTITION BY topic ORDER BY created_utc)) > 1209600, FALSE)::INTEGER AS late
                         FROM p WHERE created_utc IS NOT NULL)))
       GROUP BY ALL""",
)
