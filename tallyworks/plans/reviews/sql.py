"""Independent DuckDB SQL reference queries used to test the review jobs."""

_CORPUS_CTE = r"""
reviews AS (
    SELECT *, fresh IS NOT DISTINCT FROM 'fresh' AS is_fresh, right(review_id::VARCHAR, 1) < '7' AS train,
           regexp_extract_all(lower(quote), '[\p{L}\p{N}_]{2,}') AS terms
    FROM movie_reviews WHERE quote IS NOT NULL
),
cells AS (
    SELECT review_id, is_fresh, train, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT *, unnest(terms) AS term FROM reviews) GROUP BY review_id, is_fresh, train, term
),
weighted AS (SELECT *, occurrences * ln((SELECT count(*) FROM reviews) / df + 1) AS tfidf FROM cells),
matrix AS (SELECT *, tfidf / sqrt(sum(tfidf ** 2) OVER (PARTITION BY review_id)) AS unit_weight FROM weighted)"""

_LOG_RATIO = "ln(nullif(count(*) FILTER (is_fresh), 0) / nullif(count(*) FILTER (NOT is_fresh), 0))"


def _classifier_cte(min_df: int) -> str:
    return f"""{_CORPUS_CTE},
prior AS (SELECT {_LOG_RATIO} FROM reviews WHERE train),
counts AS (
    SELECT term, sum(if(train AND is_fresh, occurrences, 0)) + 1 AS f,
           sum(if(train AND NOT is_fresh, occurrences, 0)) + 1 AS r
    FROM cells WHERE df >= {min_df} GROUP BY term
),
model AS (SELECT *, ln(f / sum(f) OVER ()) - ln(r / sum(r) OVER ()) AS evidence FROM counts),
sums AS (SELECT review_id, sum(occurrences * evidence) AS total FROM cells JOIN model USING (term) GROUP BY ALL),
scored AS (SELECT *, (FROM prior) + coalesce(total, 0) AS odds FROM reviews LEFT JOIN sums USING (review_id))"""


TERM_MATRIX = f"""
WITH {_CORPUS_CTE}
SELECT review_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, occurrences, df, tfidf, unit_weight
FROM matrix
"""

DOCUMENT_FREQUENCY_CDF = f"""
WITH {_CORPUS_CTE}, levels AS (SELECT df, count(DISTINCT term) AS terms FROM cells GROUP BY df)
SELECT df, terms, (sum(terms) OVER (ORDER BY df))::BIGINT AS cumulative_terms,
       cumulative_terms / sum(terms) OVER () AS cumulative_share
FROM levels
"""

CHI_SQUARE_TERMS = f"""
WITH {_CORPUS_CTE},
tables AS (
    SELECT term, count(*) FILTER (is_fresh) AS a, count(*) FILTER (NOT is_fresh) AS b,
           (SELECT count(*) FROM reviews WHERE is_fresh)::DOUBLE - a AS c,
           (SELECT count(*) FROM reviews WHERE NOT is_fresh)::DOUBLE - b AS d
    FROM cells GROUP BY term
),
scored AS (
    SELECT *, (a + b) * (c + d) * (a + c) * (b + d) AS margins,
           round((a + b + c + d) * (a * d - b * c) ** 2 / margins, 6) AS chi_square
    FROM tables WHERE margins > 0
)
SELECT term, row_number() OVER (ORDER BY chi_square DESC, term) AS rank, a AS fresh_reviews,
       b AS rotten_reviews, chi_square
FROM scored QUALIFY rank <= 100
"""

SEARCH_HITS = rf"""
WITH {_CORPUS_CTE},
asked AS (
    SELECT query_text, term, count(*) * ln((SELECT count(*) FROM reviews) / df + 1) AS weight
    FROM (
        SELECT query_text, unnest(regexp_extract_all(lower(query_text), '\w\w+')) AS term
        FROM unnest(['jealous gossip', 'remarkable touching superb movie', 'not good, NOT witty']) q(query_text)
    ) JOIN (SELECT DISTINCT term, df FROM cells) USING (term) GROUP BY query_text, term, df
),
unit AS (SELECT *, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY query_text)) AS share FROM asked),
scored AS (
    SELECT query_text, review_id, round(sum(share * unit_weight), 9) AS cosine
    FROM unit JOIN matrix USING (term) GROUP BY ALL
)
SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY cosine DESC, review_id) AS rank,
       review_id, cosine
FROM scored QUALIFY rank <= 10
"""

FRESHNESS_PREDICTIONS = f"""
WITH {_classifier_cte(1)}
SELECT review_id, if(train, 'train', 'test') AS split, is_fresh, odds AS log_odds, odds > 1e-9 AS prediction
FROM scored
"""

INDICATIVE_WORDS = f"""
WITH {_classifier_cte(3)}
SELECT side, row_number() OVER (PARTITION BY side ORDER BY direction * f / r, term) AS rank, term,
       1 / (1 + exp(-(FROM prior) - evidence)) AS p_fresh
FROM model, (VALUES ('good', -1), ('bad', 1)) sides(side, direction)
WHERE (FROM prior) IS NOT NULL QUALIFY rank <= 10
"""

WORST_MISTAKES = f"""
WITH {_classifier_cte(3)}
SELECT is_fresh,
       row_number() OVER (PARTITION BY is_fresh ORDER BY if(is_fresh, 1, -1) * round(odds, 6), review_id) AS rank,
       review_id, round(odds, 6) AS log_odds, quote
FROM scored WHERE odds IS NOT NULL QUALIFY rank <= 5
"""

ALPHA_LIKELIHOODS = f"""
WITH {_CORPUS_CTE},
folded AS (SELECT review_id, is_fresh, ntile(5) OVER (ORDER BY review_id) AS fold FROM reviews WHERE train),
fits AS (FROM range(1, 6) folds(held), unnest([0.1, 1, 5, 10, 50]::DOUBLE[]) alphas(alpha)),
priors AS (SELECT held, alpha, {_LOG_RATIO} AS prior FROM fits LEFT JOIN folded ON fold <> held GROUP BY ALL),
counts AS (
    SELECT held, alpha, term, sum(if(fold <> held AND is_fresh, occurrences, 0)) + alpha AS f,
           sum(if(fold <> held AND NOT is_fresh, occurrences, 0)) + alpha AS r
    FROM cells LEFT JOIN folded USING (review_id, is_fresh), fits WHERE df >= 3 GROUP BY held, alpha, term
),
model AS (
    SELECT *, ln(f / sum(f) OVER fit) - ln(r / sum(r) OVER fit) AS evidence
    FROM counts WINDOW fit AS (PARTITION BY held, alpha)
),
scored AS (
    SELECT alpha, if(is_fresh, 1, -1) * (prior + coalesce(sum(occurrences * evidence), 0)) AS odds
    FROM folded JOIN priors ON fold = held LEFT JOIN cells USING (review_id, is_fresh)
    LEFT JOIN model USING (held, alpha, term) GROUP BY review_id, is_fresh, alpha, prior
),
scores AS (SELECT alpha, sum(least(odds, 0) - ln(1 + exp(-abs(odds)))) / 5 AS score FROM scored GROUP BY alpha)
SELECT *, row_number() OVER (ORDER BY score DESC, alpha) = 1 AS best
FROM scores WHERE NOT EXISTS (FROM priors WHERE prior IS NULL)
"""

PHRASE_ACCURACIES = f"""
WITH {_CORPUS_CTE},
documents AS (
    SELECT review_id, is_fresh, review_id % 4 <> 0 AS train, terms, max_n FROM reviews, range(1, 7) m(max_n)
),
features AS (
    SELECT max_n, review_id, is_fresh, train,
           unnest([array_to_string(terms[i:i + n - 1], ' ') FOR i IN range(1, len(terms) - n + 2)]) AS phrase
    FROM documents JOIN range(1, 7) lengths(n) ON n <= max_n
),
counts AS (
    SELECT max_n, phrase, count(*) FILTER (train AND is_fresh) + 1 AS f,
           count(*) FILTER (train AND NOT is_fresh) + 1 AS r
    FROM features GROUP BY ALL
),
model AS (
    SELECT *, ln(f / sum(f) OVER fit) - ln(r / sum(r) OVER fit) AS evidence
    FROM counts WINDOW fit AS (PARTITION BY max_n)
),
sums AS (SELECT max_n, review_id, sum(evidence) AS total FROM features JOIN model USING (max_n, phrase) GROUP BY ALL),
prior AS (SELECT {_LOG_RATIO} FROM reviews WHERE review_id % 4 <> 0),
judged AS (
    SELECT max_n, train, (((FROM prior) + coalesce(total, 0) > 1e-9) = is_fresh)::INT AS hit
    FROM documents LEFT JOIN sums USING (max_n, review_id)
)
SELECT m.max_n, (SELECT count(*) FROM counts WHERE counts.max_n = m.max_n) AS vocabulary,
       avg(hit) FILTER (train) AS train_accuracy, avg(hit) FILTER (NOT train) AS test_accuracy
FROM range(1, 7) m(max_n) LEFT JOIN judged USING (max_n) GROUP BY m.max_n
"""

CRITIC_RATES = """
SELECT critic, count(*) AS reviews, count(DISTINCT rtid) AS movies,
       count(*) FILTER (fresh = 'fresh') AS fresh_reviews, fresh_reviews / reviews AS fresh_rate
FROM movie_reviews WHERE quote IS NOT NULL AND critic IS NOT NULL GROUP BY critic HAVING count(*) > 100
"""
