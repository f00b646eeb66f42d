"""Reference SQL for DuckDB, used to test the Spark jobs against a second engine.

Each constant is one standalone statement over the feed tables registered as
views under their own names (``review_feed``, ``feed_lines``,
``sentiment_lexicon``).  The statements restate what each job returns in plain
SQL (window ranking, joins, group-bys), independently of the Spark code, under
the same fixed run settings: run id ``fixture-run``, clock and ``as_of``
2025-01-01 (UTC).  Means of integers are rounded exactly from integer sums.
"""

from __future__ import annotations

# Canonical rows: one per feed row, with the raw columns that travel along.
_CONFORMED = r"""
conformed0 AS (
  SELECT
    sha256(concat_ws('||', reviewerID, asin, CAST(unixReviewTime AS VARCHAR), reviewText)) AS review_id,
    asin AS product_id,
    reviewerID AS user_id,
    trim(regexp_replace(coalesce(reviewText, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS review_text,
    coalesce(trim(summary, ' '), '') AS review_title,
    CASE WHEN overall > -2147483649.0 AND overall < 2147483648.0 THEN CAST(trunc(overall) AS INTEGER) END AS star_rating,
    coalesce(CASE WHEN helpful[1] BETWEEN -2147483648 AND 2147483647 THEN CAST(helpful[1] AS INTEGER) END, 0) AS helpful_votes,
    CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
         THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END AS review_date,
    coalesce(lower(trim(nullif(regexp_extract(drop_file, '(^|/)feeds/([^/]+)/', 2), ''), ' ')), 'unknown') AS category,
    coalesce(trim(title, ' '), 'unknown') AS product_title,
    coalesce(verified, false) AS verified_purchase,
    _corrupt_record, drop_file, landed_at, vote, helpful
  FROM review_feed
),
conformed AS (
  SELECT *,
    CAST(length(review_text) AS INTEGER) AS review_length,
    CAST(length(review_title) AS INTEGER) AS title_length,
    CAST(year(review_date) AS INTEGER) AS review_year,
    CAST(month(review_date) AS INTEGER) AS review_month,
    CAST(weekofyear(review_date) AS INTEGER) AS review_week,
    CASE WHEN length(review_text) > 0 THEN helpful_votes / length(review_text) ELSE 0.0 END AS helpful_vote_ratio
  FROM conformed0
)"""

_CANONICAL = (
    "review_id, product_id, user_id, review_text, review_title, star_rating, helpful_votes, review_date, "
    "category, product_title, verified_purchase, review_length, title_length, review_year, review_month, "
    "review_week, helpful_vote_ratio"
)

# Lexicon scores per distinct text: hits in units of 1e-4, then the mean.
_SCORES = r"""
texts AS (SELECT DISTINCT review_text FROM conformed),
toks AS (SELECT review_text, regexp_extract_all(lower(review_text), '[a-z]+(''[a-z]+)?') AS ts FROM texts),
pos AS (SELECT review_text, ts, unnest(range(1, len(ts) + 1)) AS i FROM toks),
hits AS (
  SELECT p.review_text,
    greatest(least(
      CASE WHEN (CASE WHEN f.term IS NOT NULL THEN n2.term IS NOT NULL ELSE n1.term IS NOT NULL END)
           THEN -((w.polarity * coalesce(f.factor * 10, 100)) // 2)
           ELSE w.polarity * coalesce(f.factor * 10, 100) END, 10000), -10000) AS v
  FROM pos p
  JOIN sentiment_lexicon w ON w.role = 'word' AND w.polarity IS NOT NULL AND w.term = p.ts[p.i]
  LEFT JOIN sentiment_lexicon f ON f.role = 'intensifier' AND f.factor IS NOT NULL AND p.i > 1 AND f.term = p.ts[p.i - 1]
  LEFT JOIN sentiment_lexicon n1 ON n1.role = 'negator' AND p.i > 1 AND n1.term = p.ts[p.i - 1]
  LEFT JOIN sentiment_lexicon n2 ON n2.role = 'negator' AND p.i > 2 AND n2.term = p.ts[p.i - 2]
),
scores AS (
  SELECT t.review_text,
    CASE WHEN coalesce(h.n, 0) > 0 THEN h.s / (h.n * 10000.0) ELSE 0.0 END AS sentiment_score,
    CASE WHEN coalesce(h.s, 0) > coalesce(h.n, 0) * 1000 THEN 'positive'
         WHEN coalesce(h.s, 0) < -coalesce(h.n, 0) * 1000 THEN 'negative'
         ELSE 'neutral' END AS sentiment_label
  FROM texts t LEFT JOIN (SELECT review_text, sum(v) AS s, count(v) AS n FROM hits GROUP BY 1) h USING (review_text)
)"""

_THEME = r"""
CASE
  WHEN contains(lower(review_text), 'delivery') OR contains(lower(review_text), 'ship') OR contains(lower(review_text), 'shipping') OR contains(lower(review_text), 'arrived') THEN 'delivery'
  WHEN contains(lower(review_text), 'package') OR contains(lower(review_text), 'packaging') OR contains(lower(review_text), 'box') OR contains(lower(review_text), 'sealed') THEN 'packaging'
  WHEN contains(lower(review_text), 'quality') OR contains(lower(review_text), 'build') OR contains(lower(review_text), 'material') THEN 'product_quality'
  WHEN contains(lower(review_text), 'durable') OR contains(lower(review_text), 'durability') OR contains(lower(review_text), 'last') OR contains(lower(review_text), 'broke') THEN 'durability'
  WHEN contains(lower(review_text), 'price') OR contains(lower(review_text), 'cost') OR contains(lower(review_text), 'value') OR contains(lower(review_text), 'expensive') OR contains(lower(review_text), 'cheap') THEN 'price'
  WHEN contains(lower(review_text), 'support') OR contains(lower(review_text), 'service') OR contains(lower(review_text), 'refund') OR contains(lower(review_text), 'seller') THEN 'customer_service'
  WHEN contains(lower(review_text), 'easy') OR contains(lower(review_text), 'use') OR contains(lower(review_text), 'setup') OR contains(lower(review_text), 'install') THEN 'usability'
  WHEN contains(lower(review_text), 'defect') OR contains(lower(review_text), 'broken') OR contains(lower(review_text), 'fault') OR contains(lower(review_text), 'issue') THEN 'defects'
  ELSE 'other' END"""

# Every feed row ranked among its copies and given its outcome.
_CLASSIFIED = (
    _CONFORMED
    + ","
    + _SCORES
    + r""",
ranked AS (
  SELECT c.*, row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_date DESC NULLS LAST, star_rating DESC NULLS LAST, helpful_votes DESC NULLS LAST,
             review_title DESC NULLS LAST, product_title DESC NULLS LAST, category DESC NULLS LAST,
             verified_purchase DESC NULLS LAST, landed_at, drop_file, _corrupt_record) AS rn,
    (product_id IS NULL OR user_id IS NULL OR review_date IS NULL OR review_text = '') AS missing
  FROM conformed c
),
enriched AS (
  SELECT r.*,
    CASE WHEN rn = 1 AND NOT missing THEN s.sentiment_score END AS sentiment_score,
    CASE WHEN rn = 1 AND NOT missing THEN s.sentiment_label END AS sentiment_label,
    CASE WHEN rn = 1 AND NOT missing THEN """
    + _THEME
    + r""" END AS keyword_theme
  FROM ranked r JOIN scores s USING (review_text)
),
classified AS (
  SELECT *,
    CASE WHEN rn > 1 THEN 'duplicate_review_id'
         WHEN missing THEN 'missing_critical_fields'
         WHEN star_rating NOT BETWEEN 1 AND 5 OR helpful_votes < 0
              OR sentiment_label NOT IN ('positive', 'neutral', 'negative') THEN 'accepted_values_violation'
         WHEN review_date > DATE '2025-01-01' THEN 'future_date'
         WHEN review_id IS NULL OR product_id IS NULL OR review_date IS NULL OR category IS NULL
              OR star_rating IS NULL OR sentiment_label IS NULL OR sentiment_score IS NULL THEN 'null_critical_columns'
    END AS rejection_reason
  FROM enriched
),
silver AS (
  SELECT """
    + _CANONICAL
    + r""", sentiment_score, sentiment_label, keyword_theme,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_ts, 'fixture-run' AS pipeline_run_id, 'feeds' AS source_file
  FROM classified WHERE rejection_reason IS NULL
)"""
)


def _exact_mean(col: str) -> str:
    """Integer mean rounded half away from zero to four decimals, from integer sums."""
    return (
        f"CAST(sign(sum({col})) * ((2 * abs(sum({col})) * 10000 + count({col})) // (2 * count({col}))) / 10000.0 AS DOUBLE)"
    )


def _share(num: str, den: str) -> str:
    return f"CAST(sign({num}) * ((2 * abs({num}) * 10000 + {den}) // (2 * {den})) / 10000.0 AS DOUBLE)"


# Mean score, rounded half away from zero to four decimals. Scores are summed in units of 1e-12;
# each may have lost half a unit, which is given back so that exact halves round up.
_SCORE_SUM = "sum(CAST(round(sentiment_score * 1e12) AS HUGEINT))"
_MEAN_SCORE = _share(f"({_SCORE_SUM} + CAST(sign({_SCORE_SUM}) AS HUGEINT) * count(*))", "(count(*) * 1000000000000::HUGEINT)")

CONFORMED_REVIEWS = f"WITH {_CONFORMED} SELECT {_CANONICAL} FROM conformed"

REVIEW_SENTIMENT = f"WITH {_CONFORMED}, {_SCORES} SELECT review_id, sentiment_score, sentiment_label FROM conformed JOIN scores USING (review_text)"

REVIEW_THEMES = f"WITH {_CONFORMED} SELECT review_id, {_THEME} AS keyword_theme FROM conformed"

CLASSIFIED_REVIEWS = f"WITH {_CLASSIFIED} SELECT review_id, review_date, star_rating, rejection_reason FROM classified"

SILVER_REVIEWS = f"WITH {_CLASSIFIED} SELECT * FROM silver"

QUARANTINE_REVIEWS = f"""WITH {_CLASSIFIED}
SELECT {_CANONICAL}, sentiment_score, sentiment_label, keyword_theme, _corrupt_record, rejection_reason,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_ts, 'fixture-run' AS pipeline_run_id, 'feeds' AS source_file
FROM classified WHERE rejection_reason IS NOT NULL"""

QUARANTINE_REASON_COUNTS = f"""WITH {_CLASSIFIED}
SELECT rejection_reason, count(*) AS rows FROM classified WHERE rejection_reason IS NOT NULL GROUP BY 1"""

COUNT_RECONCILIATION = f"""WITH {_CLASSIFIED}
SELECT count(*) AS bronze_rows, count(DISTINCT review_id) AS latest_rows,
  count(*) FILTER (WHERE rejection_reason IS NULL) AS silver_rows,
  count(*) FILTER (WHERE rejection_reason <> 'duplicate_review_id') AS rejected_rows,
  count(*) FILTER (WHERE rejection_reason = 'duplicate_review_id') AS duplicate_rows,
  count(DISTINCT review_id) = count(*) FILTER (WHERE rejection_reason IS NULL OR rejection_reason <> 'duplicate_review_id')
    AND count(*) = count(*) FILTER (WHERE rejection_reason IS NULL) + count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS balanced
FROM classified"""

LATEST_REVIEW_COPIES = f"WITH {_CLASSIFIED} SELECT {_CANONICAL} FROM ranked WHERE rn = 1"

SUPERSEDED_REVIEW_COPIES = f"WITH {_CLASSIFIED} SELECT {_CANONICAL} FROM ranked WHERE rn > 1"

DUPLICATE_REVIEW_IDS = f"WITH {_CONFORMED} SELECT review_id, count(*) AS count FROM conformed GROUP BY 1 HAVING count(*) > 1"

MISSING_CRITICAL_FIELDS = f"""WITH {_CLASSIFIED}
SELECT review_id, list_filter([
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN review_date IS NULL THEN 'review_date' END,
    CASE WHEN review_text = '' THEN 'review_text' END], lambda x: x IS NOT NULL) AS missing
FROM ranked WHERE rn = 1 AND missing"""

ACCEPTED_VALUES_VIOLATIONS = f"""WITH {_CLASSIFIED}
SELECT review_id, star_rating, helpful_votes FROM enriched
WHERE rn = 1 AND NOT missing AND (star_rating NOT BETWEEN 1 AND 5 OR helpful_votes < 0)"""

FUTURE_DATED_REVIEWS = f"""WITH {_CLASSIFIED}
SELECT review_id, review_date FROM ranked WHERE rn = 1 AND NOT missing AND review_date > DATE '2025-01-01'"""

NULL_CRITICAL_ROWS = f"""WITH {_CLASSIFIED}
SELECT review_id, list_filter([
    CASE WHEN review_id IS NULL THEN 'review_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN review_date IS NULL THEN 'review_date' END, CASE WHEN category IS NULL THEN 'category' END,
    CASE WHEN star_rating IS NULL THEN 'star_rating' END, CASE WHEN sentiment_label IS NULL THEN 'sentiment_label' END,
    CASE WHEN sentiment_score IS NULL THEN 'sentiment_score' END], lambda x: x IS NOT NULL) AS null_columns
FROM enriched WHERE rn = 1 AND NOT missing AND (review_id IS NULL OR product_id IS NULL OR review_date IS NULL
  OR category IS NULL OR star_rating IS NULL OR sentiment_label IS NULL OR sentiment_score IS NULL)"""

HELPFUL_VOTES_FROM_VOTE = f"""WITH {_CONFORMED}
SELECT review_id,
  CASE WHEN helpful[1] IS NOT NULL
       THEN coalesce(CASE WHEN helpful[1] BETWEEN -2147483648 AND 2147483647 THEN CAST(helpful[1] AS INTEGER) END, 0)
       ELSE coalesce(CASE WHEN regexp_full_match(trim(vote, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+')
                           AND TRY_CAST(replace(trim(vote, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ',', '') AS HUGEINT) <= 2147483647
                          THEN CAST(replace(trim(vote, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ',', '') AS INTEGER) END, 0)
  END AS helpful_votes
FROM conformed"""

FACT_REVIEWS = f"""WITH {_CLASSIFIED}
SELECT review_id, product_id, user_id, review_date, category, star_rating, helpful_votes, sentiment_label,
  sentiment_score, review_length, pipeline_run_id FROM silver"""

DIM_PRODUCTS = f"""WITH {_CLASSIFIED}
SELECT product_id, product_title, category, count(*) AS total_reviews, {_exact_mean('star_rating')} AS avg_rating,
  {_MEAN_SCORE} AS avg_sentiment_score
FROM silver GROUP BY 1, 2, 3"""

DAILY_REVIEW_METRICS = f"""WITH {_CLASSIFIED}
SELECT review_date, category, count(*) AS total_reviews, {_exact_mean('star_rating')} AS avg_rating,
  {_MEAN_SCORE} AS avg_sentiment_score, CAST(sum(helpful_votes) AS BIGINT) AS total_helpful_votes
FROM silver GROUP BY 1, 2"""

CATEGORY_SENTIMENT_SUMMARY = f"""WITH {_CLASSIFIED}
SELECT category, count(*) AS total_reviews, {_exact_mean('star_rating')} AS avg_rating,
  {_MEAN_SCORE} AS avg_sentiment_score,
  count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_review_count,
  count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_review_count,
  count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_review_count
FROM silver GROUP BY 1"""

PRODUCT_REVIEW_SUMMARY = f"""WITH {_CLASSIFIED}
SELECT product_id, product_title, category, count(*) AS total_reviews, {_exact_mean('star_rating')} AS avg_rating,
  {_exact_mean('helpful_votes')} AS avg_helpful_votes, {_MEAN_SCORE} AS avg_sentiment_score
FROM silver GROUP BY 1, 2, 3"""

NEGATIVE_THEME_SUMMARY = f"""WITH {_CLASSIFIED}
SELECT category, keyword_theme, count(*) AS negative_review_count FROM silver
WHERE sentiment_label = 'negative' GROUP BY 1, 2"""

KPI_TOP_RATED = f"""WITH p AS ({PRODUCT_REVIEW_SUMMARY})
SELECT product_id, product_title, avg_rating FROM p
ORDER BY avg_rating DESC, product_id, product_title, category LIMIT 20"""

KPI_MOST_REVIEWED = f"""WITH p AS ({PRODUCT_REVIEW_SUMMARY})
SELECT product_id, product_title, total_reviews FROM p
ORDER BY total_reviews DESC, product_id, product_title, category LIMIT 20"""

KPI_NEGATIVE_THEMES = f"""WITH n AS ({NEGATIVE_THEME_SUMMARY})
SELECT category, keyword_theme, CAST(sum(negative_review_count) AS BIGINT) AS negatives FROM n GROUP BY 1, 2"""

KPI_HELPFUL_CATEGORIES = f"""WITH d AS ({DAILY_REVIEW_METRICS})
SELECT category, CAST(sum(total_helpful_votes) AS BIGINT) AS helpful_votes FROM d GROUP BY 1"""

KPI_RATING_TREND = f"WITH d AS ({DAILY_REVIEW_METRICS}) SELECT review_date, avg_rating FROM d"

KPI_BEST_SENTIMENT = f"WITH c AS ({CATEGORY_SENTIMENT_SUMMARY}) SELECT category, avg_sentiment_score FROM c"

EARLIEST_DAILY_ROWS = f"WITH d AS ({DAILY_REVIEW_METRICS}) SELECT * FROM d ORDER BY review_date, category LIMIT 20"

WEEKLY_REVIEW_METRICS = f"""WITH {_CLASSIFIED}
SELECT review_year, review_week, category, count(*) AS total_reviews, {_exact_mean('star_rating')} AS avg_rating,
  {_MEAN_SCORE} AS avg_sentiment_score FROM silver GROUP BY 1, 2, 3"""

MONTHLY_CATEGORY_RATINGS = f"""WITH {_CLASSIFIED}
SELECT review_year, review_month, category, count(*) AS total_reviews, {_exact_mean('star_rating')} AS avg_rating,
  {_share("count(*) FILTER (WHERE sentiment_label = 'positive')", "count(*)")} AS positive_share,
  {_share("count(*) FILTER (WHERE sentiment_label = 'negative')", "count(*)")} AS negative_share
FROM silver GROUP BY 1, 2, 3"""

MOST_HELPFUL_REVIEWS = f"""WITH {_CLASSIFIED}, r AS (
  SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id
           ORDER BY helpful_votes DESC, helpful_vote_ratio DESC, review_id) AS INTEGER) AS rank,
         review_id, helpful_votes FROM silver)
SELECT * FROM r WHERE rank <= 3"""

VERIFIED_PURCHASE_RATINGS = f"""WITH {_CLASSIFIED}
SELECT category, verified_purchase, count(*) AS total_reviews, {_exact_mean('star_rating')} AS avg_rating,
  {_MEAN_SCORE} AS avg_sentiment_score FROM silver GROUP BY 1, 2"""

PRODUCT_THEME_SENTIMENT = f"""WITH {_CLASSIFIED}
SELECT product_id, keyword_theme, count(*) AS total_reviews,
  count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_reviews,
  count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_reviews,
  count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_reviews
FROM silver GROUP BY 1, 2"""

REVIEWER_ACTIVITY = f"""WITH {_CLASSIFIED}
SELECT user_id, count(*) AS reviews, count(DISTINCT product_id) AS products, {_exact_mean('star_rating')} AS avg_rating,
  min(review_date) AS first_review_date, max(review_date) AS last_review_date FROM silver GROUP BY 1"""

RATING_SENTIMENT_CROSSTAB = f"""WITH {_CLASSIFIED}, c AS (
  SELECT star_rating, sentiment_label, count(*) AS reviews FROM silver GROUP BY 1, 2)
SELECT star_rating, sentiment_label, reviews,
  {_share("reviews", "sum(reviews) OVER (PARTITION BY star_rating)")} AS share FROM c"""

CATEGORY_STAR_DISTRIBUTION = f"""WITH {_CLASSIFIED}, c AS (
  SELECT category, star_rating, count(*) AS reviews FROM silver GROUP BY 1, 2)
SELECT category, star_rating, reviews,
  {_share("reviews", "sum(reviews) OVER (PARTITION BY category)")} AS share FROM c"""

REVIEW_LENGTH_BY_RATING = f"""WITH {_CLASSIFIED}
SELECT star_rating, count(*) AS reviews, {_exact_mean('review_length')} AS avg_review_length,
  min(review_length) AS min_review_length, max(review_length) AS max_review_length,
  {_exact_mean('title_length')} AS avg_title_length FROM silver GROUP BY 1"""

MOST_NEGATIVE_PRODUCTS = f"""WITH {_CLASSIFIED}, p AS (
  SELECT product_id, count(*) AS total_reviews,
    count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_reviews FROM silver GROUP BY 1 HAVING count(*) >= 20)
SELECT product_id, total_reviews, negative_reviews, {_share("negative_reviews", "total_reviews")} AS negative_share FROM p
ORDER BY negative_share DESC, total_reviews DESC, product_id LIMIT 20"""

MONTHLY_NEGATIVE_THEMES = f"""WITH {_CLASSIFIED}
SELECT review_year, review_month, category, keyword_theme, count(*) AS negative_reviews FROM silver
WHERE sentiment_label = 'negative' GROUP BY 1, 2, 3, 4"""

LATE_ARRIVING_REVIEWS = f"""WITH {_CONFORMED}, l AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, category, review_date FROM conformed)
SELECT landing_date, category, count(*) AS rows,
  count(*) FILTER (WHERE review_date <= landing_date - INTERVAL 30 DAY) AS late_rows,
  count(*) FILTER (WHERE review_date IS NULL) AS undated_rows,
  count(*) FILTER (WHERE review_date > landing_date) AS future_rows
FROM l GROUP BY 1, 2"""

PRODUCT_TITLE_VARIANTS = f"""WITH {_CLASSIFIED}, t AS (SELECT DISTINCT product_id, product_title FROM silver)
SELECT product_id, list_sort(list(product_title)) AS titles, count(*) AS n_titles FROM t GROUP BY 1 HAVING count(*) >= 2"""

DROP_FILE_QUALITY = f"""WITH {_CLASSIFIED}
SELECT drop_file, min(landed_at) AS landed_at, count(*) AS rows,
  count(*) FILTER (WHERE rejection_reason IS NULL) AS accepted_rows,
  count(*) FILTER (WHERE rejection_reason = 'duplicate_review_id') AS duplicate_rows,
  count(*) FILTER (WHERE rejection_reason <> 'duplicate_review_id') AS rejected_rows
FROM classified GROUP BY 1"""

CATEGORY_THEME_TREND = f"""WITH {_CLASSIFIED}, w AS (
  SELECT CAST(date_trunc('week', review_date) AS DATE) AS week_start, category, keyword_theme, count(*) AS negative_reviews
  FROM silver WHERE sentiment_label = 'negative' GROUP BY 1, 2, 3)
SELECT a.week_start, a.category, a.keyword_theme, a.negative_reviews,
  coalesce(b.negative_reviews, 0) AS previous_week_reviews, a.negative_reviews - coalesce(b.negative_reviews, 0) AS change
FROM w a LEFT JOIN w b ON b.category = a.category AND b.keyword_theme = a.keyword_theme
  AND b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)"""

CORRUPT_FEED_LINES = r"""SELECT drop_file, line_no, line FROM feed_lines
WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
  AND (coalesce(CASE WHEN json_valid(line) THEN json_type(CAST(line AS JSON)) END, '') <> 'OBJECT'
       OR regexp_matches(line, ',[ \t\n\x0B\f\r]*[}\]][ \t\n\x0B\f\r]*$'))"""

# Lines that are exactly one JSON object (strictly: no trailing commas), parsed.
_OBJECT_LINES = r"""
objs AS (
  SELECT drop_file, line_no, CAST(line AS JSON) AS j FROM feed_lines
  WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(CAST(line AS JSON)) END, '') = 'OBJECT'
    AND NOT regexp_matches(line, ',[ 	

]*[}\]][ 	

]*$')
)"""

FEED_SCHEMA_FIELDS = f"""WITH {_OBJECT_LINES},
kv AS (SELECT j, unnest(json_keys(j)) AS field FROM objs),
kinds AS (
  SELECT field, CASE json_type(j, '$."' || field || '"')
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'DOUBLE' THEN 'number'
      ELSE 'integer' END AS kind
  FROM kv)
SELECT field, list_sort(list(DISTINCT kind)) AS kinds, count(*) AS lines FROM kinds GROUP BY field"""

BOOLEAN_DOMAIN_VIOLATIONS = f"""WITH {_OBJECT_LINES},
v AS (SELECT drop_file, line_no, json_type(j, '$.verified') AS t, j ->> '$.verified' AS txt FROM objs)
SELECT drop_file, line_no, txt AS verified_text FROM v
WHERE t IS NOT NULL AND t NOT IN ('NULL', 'BOOLEAN')
  AND lower(trim(txt, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
      NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')"""

# Reports: the same rows as their gold table (row order is checked separately).
REPORT_CATEGORY_SENTIMENT = CATEGORY_SENTIMENT_SUMMARY
REPORT_DAILY_METRICS = DAILY_REVIEW_METRICS
REPORT_NEGATIVE_THEMES = NEGATIVE_THEME_SUMMARY
REPORT_PRODUCT_SUMMARY = PRODUCT_REVIEW_SUMMARY

# The first-ranked copy of each landing, and the copies that start a new version.
REVIEW_VERSION_HISTORY = f"""WITH {_CONFORMED},
landed AS (
  SELECT * FROM conformed WHERE _corrupt_record IS NULL
  QUALIFY row_number() OVER (
    PARTITION BY review_id, landed_at
    ORDER BY review_date DESC NULLS LAST, star_rating DESC NULLS LAST, helpful_votes DESC NULLS LAST) = 1
),
starts AS (
  SELECT * FROM landed WINDOW w AS (PARTITION BY review_id ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR star_rating IS DISTINCT FROM lag(star_rating) OVER w
    OR helpful_votes IS DISTINCT FROM lag(helpful_votes) OVER w OR review_date IS DISTINCT FROM lag(review_date) OVER w
)
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version_no, star_rating, helpful_votes, review_date,
  landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY review_id ORDER BY landed_at)"""

PRODUCT_RATING_CHANGE = f"""WITH {_CLASSIFIED},
r AS (SELECT product_id, count(*) AS n, sum(star_rating) AS s FROM silver WHERE review_date BETWEEN '2024-10-04' AND '2025-01-01' GROUP BY 1),
e AS (SELECT product_id, count(*) AS n, sum(star_rating) AS s FROM silver WHERE review_date BETWEEN '2024-07-06' AND '2024-10-03' GROUP BY 1)
SELECT product_id, r.n AS recent_reviews, e.n AS earlier_reviews, {_share("r.s", "r.n")} AS recent_avg_rating,
  {_share("e.s", "e.n")} AS earlier_avg_rating, {_share("(r.s * e.n - e.s * r.n)", "(r.n * e.n)")} AS rating_change
FROM r JOIN e USING (product_id)"""

PRODUCT_COMPLAINT_SPIKES = f"""WITH {_CLASSIFIED},
c AS (SELECT product_id, review_date, keyword_theme FROM silver WHERE sentiment_label = 'negative'),
near AS (SELECT DISTINCT product_id, CAST(review_date + CAST(i AS INTEGER) AS DATE) AS day FROM c CROSS JOIN range(7) t(i)),
sums AS (
  SELECT near.product_id, day, count(*) FILTER (WHERE review_date >= day - 6) AS week, count(*) FILTER (WHERE review_date < day - 6) AS before
  FROM near JOIN c ON c.product_id = near.product_id AND review_date BETWEEN day - 34 AND day WHERE day <= DATE '2025-01-01' GROUP BY 1, 2
),
alarming AS (
  SELECT product_id, day, day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run
  FROM sums WHERE week >= 3 AND week >= 3 * before / 4.0
),
runs AS (SELECT product_id, min(day) AS first_day, max(day) AS last_day FROM alarming GROUP BY product_id, run),
themes AS (
  SELECT product_id, first_day, last_day, keyword_theme, count(*) AS n
  FROM runs JOIN c USING (product_id) WHERE review_date BETWEEN first_day - 6 AND last_day GROUP BY ALL
)
SELECT product_id, first_day, last_day, CAST(sum(n) AS BIGINT) AS complaints,
  first(keyword_theme ORDER BY n DESC, list_position(['delivery', 'packaging', 'product_quality', 'durability', 'price',
    'customer_service', 'usability', 'defects', 'other'], keyword_theme)) AS keyword_theme
FROM themes GROUP BY 1, 2, 3"""

REVIEWER_BURST_ACTIVITY = f"""WITH {_CLASSIFIED.replace("FROM review_feed", "FROM (FROM review_feed UNION ALL BY NAME FROM marketplace_feed)")}
SELECT user_id, product_id, review_date, count(*) AS reviews, {_exact_mean("star_rating")} AS avg_rating
FROM silver GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

COMPLAINT_TERMS = f"""WITH {_CLASSIFIED},
totals AS (
  SELECT category, count(*) FILTER (WHERE sentiment_label = 'negative') AS n, count(*) FILTER (WHERE sentiment_label <> 'negative') AS m
  FROM silver GROUP BY 1
),
terms AS (
  SELECT category, sentiment_label, unnest(list_distinct(regexp_extract_all(lower(review_text), '[a-z]+(''[a-z]+)?'))) AS term FROM silver
),
counts AS (
  SELECT category, term, count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_reviews,
    count(*) FILTER (WHERE sentiment_label <> 'negative') AS other_reviews
  FROM terms WHERE term NOT IN (SELECT term FROM sentiment_lexicon) GROUP BY 1, 2
),
lifts AS (
  SELECT category, term, negative_reviews, other_reviews,
    {_share("((negative_reviews + 1) * (m + 1))", "((n + 1) * (other_reviews + 1))")} AS lift
  FROM counts JOIN totals USING (category) WHERE negative_reviews > 0 AND 100 * negative_reviews >= n
)
SELECT * FROM lifts QUALIFY row_number() OVER (PARTITION BY category ORDER BY lift DESC, negative_reviews DESC, term) <= 20"""

UNDATED_REVIEW_REPLAY = f"""WITH {_CLASSIFIED},
dated AS (
  SELECT c.review_id, CAST(make_timestamp(u.epoch * 1000000) AS DATE) AS review_date, star_rating, helpful_votes, product_id, user_id, review_text
  FROM classified c JOIN (
    SELECT DISTINCT sha256(concat_ws('||', reviewerID, asin, CAST(unixReviewTime AS VARCHAR), reviewText)) AS review_id, unixReviewTime AS epoch
    FROM review_feed WHERE unixReviewTime IS NOT NULL
  ) u USING (review_id)
  WHERE rejection_reason = 'missing_critical_fields' AND review_date IS NULL
)
SELECT review_id, review_date, star_rating,
  CASE WHEN product_id IS NULL OR user_id IS NULL OR review_date IS NULL OR review_text = '' THEN 'missing_critical_fields'
       WHEN star_rating NOT BETWEEN 1 AND 5 OR helpful_votes < 0 THEN 'accepted_values_violation'
       WHEN review_date > DATE '2025-01-01' THEN 'future_date'
       WHEN star_rating IS NULL THEN 'null_critical_columns' END AS rejection_reason
FROM dated"""


# Reference SQL by job name.
BY_JOB = {
    "review_version_history": REVIEW_VERSION_HISTORY,
    "product_rating_change": PRODUCT_RATING_CHANGE,
    "product_complaint_spikes": PRODUCT_COMPLAINT_SPIKES,
    "reviewer_burst_activity": REVIEWER_BURST_ACTIVITY,
    "complaint_terms": COMPLAINT_TERMS,
    "undated_review_replay": UNDATED_REVIEW_REPLAY,
    "conform_reviews": CONFORMED_REVIEWS,
    "review_sentiment": REVIEW_SENTIMENT,
    "review_themes": REVIEW_THEMES,
    "classify_reviews": CLASSIFIED_REVIEWS,
    "silver_reviews": SILVER_REVIEWS,
    "quarantine_reviews": QUARANTINE_REVIEWS,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
    "count_reconciliation": COUNT_RECONCILIATION,
    "latest_review_copies": LATEST_REVIEW_COPIES,
    "superseded_review_copies": SUPERSEDED_REVIEW_COPIES,
    "duplicate_review_ids": DUPLICATE_REVIEW_IDS,
    "missing_critical_fields": MISSING_CRITICAL_FIELDS,
    "accepted_values_violations": ACCEPTED_VALUES_VIOLATIONS,
    "future_dated_reviews": FUTURE_DATED_REVIEWS,
    "null_critical_rows": NULL_CRITICAL_ROWS,
    "helpful_votes_from_vote": HELPFUL_VOTES_FROM_VOTE,
    "fact_reviews": FACT_REVIEWS,
    "dim_products": DIM_PRODUCTS,
    "daily_review_metrics": DAILY_REVIEW_METRICS,
    "category_sentiment_summary": CATEGORY_SENTIMENT_SUMMARY,
    "product_review_summary": PRODUCT_REVIEW_SUMMARY,
    "negative_theme_summary": NEGATIVE_THEME_SUMMARY,
    "report_category_sentiment": REPORT_CATEGORY_SENTIMENT,
    "report_daily_metrics": REPORT_DAILY_METRICS,
    "report_negative_themes": REPORT_NEGATIVE_THEMES,
    "report_product_summary": REPORT_PRODUCT_SUMMARY,
    "kpi_best_sentiment": KPI_BEST_SENTIMENT,
    "kpi_top_rated": KPI_TOP_RATED,
    "kpi_most_reviewed": KPI_MOST_REVIEWED,
    "kpi_rating_trend": KPI_RATING_TREND,
    "kpi_negative_themes": KPI_NEGATIVE_THEMES,
    "kpi_helpful_categories": KPI_HELPFUL_CATEGORIES,
    "earliest_daily_rows": EARLIEST_DAILY_ROWS,
    "weekly_review_metrics": WEEKLY_REVIEW_METRICS,
    "monthly_category_ratings": MONTHLY_CATEGORY_RATINGS,
    "most_helpful_reviews": MOST_HELPFUL_REVIEWS,
    "verified_purchase_ratings": VERIFIED_PURCHASE_RATINGS,
    "product_theme_sentiment": PRODUCT_THEME_SENTIMENT,
    "reviewer_activity": REVIEWER_ACTIVITY,
    "rating_sentiment_crosstab": RATING_SENTIMENT_CROSSTAB,
    "category_star_distribution": CATEGORY_STAR_DISTRIBUTION,
    "review_length_by_rating": REVIEW_LENGTH_BY_RATING,
    "most_negative_products": MOST_NEGATIVE_PRODUCTS,
    "monthly_negative_themes": MONTHLY_NEGATIVE_THEMES,
    "late_arriving_reviews": LATE_ARRIVING_REVIEWS,
    "product_title_variants": PRODUCT_TITLE_VARIANTS,
    "drop_file_quality": DROP_FILE_QUALITY,
    "corrupt_feed_lines": CORRUPT_FEED_LINES,
    "category_theme_trend": CATEGORY_THEME_TREND,
    "feed_schema_fields": FEED_SCHEMA_FIELDS,
    "boolean_domain_violations": BOOLEAN_DOMAIN_VIOLATIONS,
}
