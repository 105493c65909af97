"""Independent DuckDB reference queries used to test the tweet jobs."""

_TOKENIZE_EXPR = r"regexp_extract_all(lower(full_text), '\p{L}+')"

_SENTIMENT_CTES = f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM source_rows),
polarities AS (
    SELECT row_no, avg(polarity) AS polarity
    FROM (SELECT row_no, unnest({_TOKENIZE_EXPR}) AS word FROM numbered) JOIN lexicon USING (word)
    WHERE isfinite(polarity) GROUP BY row_no
),
coded AS (
    SELECT numbered.*, sent_by = friend_of AS own, created_at::DATE AS day,
           CASE WHEN full_text IS NULL THEN NULL WHEN polarity < -0.5 THEN 0
                WHEN polarity > 0.5 THEN 2 ELSE 1 END AS code
    FROM numbered LEFT JOIN polarities USING (row_no)
)"""

_TWEET_SENTIMENT_CTES = f"source_rows AS (FROM tweets), {_SENTIMENT_CTES}"

_DAILY_CONTAGION_CTES = """
friend_means AS (
    SELECT friend_of, day, count(*) AS friends, avg(mean) AS sent_avg
    FROM (SELECT friend_of, day, sent_by, avg(code) AS mean FROM coded WHERE NOT own GROUP BY ALL)
    GROUP BY ALL
),
sides AS (
    SELECT friend_of, day, own, count(*) AS total, count(*) FILTER (code = 0) AS negative,
           count(*) FILTER (code = 1) AS neutral, count(*) FILTER (code = 2) AS positive, avg(code) AS mean
    FROM coded GROUP BY ALL
),
report AS (
    SELECT friend_of AS profilename, day, f.total, friends, f.negative, f.neutral, f.positive, sent_avg,
           f.mean AS weighted_avg, p.total AS p_total, p.negative AS p_negative, p.neutral AS p_neutral,
           p.positive AS p_positive, p.mean AS p_sent_avg
    FROM sides f JOIN sides p USING (friend_of, day) JOIN friend_means USING (friend_of, day)
    WHERE p.own AND NOT f.own
)"""

_RAW_TWEETS_CTES = """
documents AS MATERIALIZED (SELECT message_id, payload AS doc FROM tweet_messages WHERE json_valid(payload)),
typed AS (
    SELECT message_id,
           if(json_type(doc, '$.id') LIKE '%BIGINT', try_cast(doc ->> '$.id' AS BIGINT), NULL) AS id,
           doc ->> '$.full_text' AS full_text,
           if(json_type(doc, '$.len') LIKE '%BIGINT', try_cast(doc ->> '$.len' AS INT), NULL) AS len,
           doc ->> '$.in_reply_to_status_id' AS in_reply_to_status_id,
           doc ->> '$.date' AS date, doc ->> '$.source' AS source,
           if(json_type(doc, '$.likes') LIKE '%BIGINT', try_cast(doc ->> '$.likes' AS INT), NULL) AS likes,
           if(json_type(doc, '$.retweet') LIKE '%BIGINT', try_cast(doc ->> '$.retweet' AS INT), NULL)
               AS retweet,
           doc ->> '$.sent_by' AS sent_by, doc ->> '$.friend_of' AS friend_of,
           doc ->> '$.hash_tag' AS hash_tag
    FROM documents
),
raw AS (FROM typed WHERE id IS NOT NULL)"""

_CLEAN_WORDS_CTES = r"""
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, regexp_extract_all(
        regexp_replace(regexp_replace(lower(full_text), '(?m)^https?://[^\n]*', '', 'g'), '[0-9]', '', 'g'),
        '[\p{L}\p{N}_]+') AS words
    FROM tweets
),
clean AS (
    SELECT row_no, row_number() OVER (PARTITION BY row_no ORDER BY place) AS place,
           coalesce(lemma, word) AS word
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered)
    LEFT JOIN lexicon USING (word) WHERE is_stop IS NOT TRUE
)"""

PUBLISHED_MESSAGES = """
SELECT id, full_text, length(full_text) AS len, in_reply_to_status_id::VARCHAR AS in_reply_to_status_id,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS date, source, favorite_count AS likes,
       retweet_count AS retweet, sent_by, friend_of,
       coalesce(array_to_string([' ' || tag.text FOR tag IN entities.hashtags], ''), '') AS hash_tag
FROM tweets
"""

PROFILE_TOTALS = """
SELECT friend_of, count(*) AS messages, count(DISTINCT id) AS distinct_tweets,
       count(*) FILTER (sent_by = friend_of) AS own_messages,
       count(DISTINCT sent_by) FILTER (sent_by <> friend_of) AS friends,
       coalesce(sum(favorite_count), 0)::BIGINT AS likes, coalesce(sum(retweet_count), 0)::BIGINT AS retweets,
       coalesce(sum(length(full_text)), 0)::BIGINT AS text_length,
       date_trunc('second', min(created_at)) AS first_at, date_trunc('second', max(created_at)) AS last_at
FROM tweets GROUP BY friend_of
"""

RAW_TWEETS = f"WITH {_RAW_TWEETS_CTES} FROM raw"

DAILY_CONTAGION = f"WITH {_TWEET_SENTIMENT_CTES}, {_DAILY_CONTAGION_CTES} FROM report"

DAILY_CONTAGION_FROM_MESSAGES = f"""
WITH {_RAW_TWEETS_CTES},
source_rows AS (
    SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS created_at FROM raw
    WHERE sent_by IS NOT NULL AND friend_of IS NOT NULL AND strftime(created_at, '%Y-%m-%d %H:%M:%S') = date
),
{_SENTIMENT_CTES}, {_DAILY_CONTAGION_CTES}
SELECT profilename, day, total, p_total, sent_avg, p_sent_avg FROM report
"""

HOURLY_SENTIMENT = f"""
WITH {_TWEET_SENTIMENT_CTES}
SELECT friend_of AS profilename, date_trunc('hour', created_at) AS hour_start, count(*) AS total,
       count(*) FILTER (code = 0) AS negative, count(*) FILTER (code = 1) AS neutral,
       count(*) FILTER (code = 2) AS positive, avg(code) AS sent_avg
FROM coded GROUP BY ALL
"""

FRIEND_SENTIMENT = f"""
WITH {_TWEET_SENTIMENT_CTES}
SELECT friend_of, sent_by AS screen_name, count(*) AS total, count(*) FILTER (code = 0) AS negative,
       count(*) FILTER (code = 1) AS neutral, count(*) FILTER (code = 2) AS positive,
       avg(code) AS sent_avg, max(created_at) AS last_at
FROM coded WHERE NOT own GROUP BY ALL
"""

SENTIMENT_BEFORE_POSTS = f"""
WITH source_rows AS (
    SELECT DISTINCT id, friend_of, sent_by, created_at, full_text FROM tweets WHERE full_text IS NOT NULL
), {_SENTIMENT_CTES},
posts AS (
    SELECT friend_of AS profilename, created_at AS posted_at, avg(code) AS own_avg,
           lag(created_at, 1, '-infinity') OVER (PARTITION BY friend_of ORDER BY created_at) AS since
    FROM coded WHERE own GROUP BY friend_of, created_at
)
SELECT profilename, posted_at, own_avg, count(code) AS seen, count(*) FILTER (code = 0) AS seen_negative,
       count(*) FILTER (code = 2) AS seen_positive, avg(code) AS seen_avg
FROM posts LEFT JOIN (FROM coded WHERE NOT own)
    ON friend_of = profilename AND created_at >= since AND created_at < posted_at
GROUP BY ALL
"""

NEXT_DAY_EFFECT = f"""
WITH {_TWEET_SENTIMENT_CTES},
means AS (SELECT friend_of, day, own, avg(code) AS mean FROM coded WHERE code IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT a.friend_of AS profilename, a.mean AS x, b.mean AS y
    FROM means a JOIN means b ON a.friend_of = b.friend_of AND b.day = a.day + 1 WHERE b.own AND NOT a.own
)
SELECT profilename, count(*) AS pairs,
       if(min(x) < max(x), round(regr_slope(y, x), 9), NULL) AS slope,
       if(min(x) < max(x), round(regr_intercept(y, x), 9), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), round(corr(y, x), 9), NULL) AS correlation
FROM paired GROUP BY profilename
"""

CLEAN_TEXTS = f"""
WITH {_CLEAN_WORDS_CTES}
SELECT id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS clean_text, count(word) AS words,
       length(clean_text) AS clean_length
FROM numbered LEFT JOIN clean USING (row_no) GROUP BY row_no, id
"""

TOKEN_IDS = f"""
WITH {_CLEAN_WORDS_CTES}
SELECT id,
       list_resize(coalesce(list(coalesce(idx, 399999) ORDER BY place) FILTER (place <= 10), []), 10, 0)
           AS token_ids,
       count(place) AS words, count(*) FILTER (place <= 10 AND idx IS NULL) AS unknown_words,
       100 * unknown_words // greatest(count(place), 1) AS unknown_pct
FROM numbered LEFT JOIN clean USING (row_no) LEFT JOIN lexicon USING (word) GROUP BY row_no, id
"""

TOP_WORDS = f"""
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) AS rank, count(*) AS occurrences,
       count(*) / max(count(*)) OVER () AS weight
FROM (SELECT unnest({_TOKENIZE_EXPR}) AS word FROM tweets)
WHERE length(word) > 1 AND word NOT IN (SELECT word FROM lexicon WHERE is_stop)
GROUP BY word QUALIFY rank <= 100
"""

MEAN_VECTORS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, id, full_text FROM tweets),
cells AS (
    SELECT word, unnest(vector)::DOUBLE AS value, generate_subscripts(vector, 1) AS place FROM lexicon
    WHERE NOT is_stop AND len(vector) = 50 AND len([v FOR v IN vector IF isfinite(v)]) = 50
),
means AS (
    SELECT row_no, place, avg(value) AS value, count(*) AS known
    FROM (SELECT row_no, unnest({_TOKENIZE_EXPR}) AS word FROM numbered) JOIN cells USING (word) GROUP BY ALL
)
SELECT id, coalesce(max(known), 0) AS known_words, list(value ORDER BY place) FILTER (known > 0) AS vector
FROM numbered LEFT JOIN means USING (row_no) GROUP BY row_no, id
"""
