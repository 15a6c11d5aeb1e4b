"""Common table expressions of the plain-SQL statements of the queries (DuckDB dialect).

They restate the results at the default clock (2025-01-03 06:00 UTC) in the most direct form:
the dense query x date grid and a scan of every pair in the publish window.
"""

TODAY = "DATE '2025-01-03'"
AS_OF = "TIMESTAMPTZ '2025-01-03 06:00:00+00:00'"

def series_ctes(source: str = "search_facts", today: str = TODAY) -> str:
    """Daily series, dense grid, baseline, spikes, runs, episodes and trends over ``source``."""
    return SERIES_TEMPLATE.replace("{source}", source).replace("{today}", today)


SERIES_TEMPLATE = """series AS (
  SELECT date, lower(query) AS query, CAST(sum(impressions) AS BIGINT) AS impressions
  FROM {source} WHERE date >= {today} - INTERVAL 93 DAY
  GROUP BY 1, 2 HAVING sum(impressions) IS NOT NULL
), dates AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS n FROM (SELECT DISTINCT date FROM series)
), grid AS (
  SELECT q.query, d.date, d.n, coalesce(s.impressions, 0) AS impressions
  FROM (SELECT DISTINCT query FROM series) q CROSS JOIN dates d
  LEFT JOIN series s ON s.query = q.query AND s.date = d.date
), base AS (
  SELECT *, CAST(count(*) OVER w AS INTEGER) AS prior_dates,
         CASE WHEN count(*) OVER w >= 3 THEN avg(impressions) OVER w END AS baseline
  FROM grid WINDOW w AS (PARTITION BY query ORDER BY n ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
), metrics AS (
  SELECT *, CASE WHEN baseline <> 0 THEN impressions / baseline END AS spike_ratio FROM base
), spikes AS (
  SELECT query, date, impressions, baseline, spike_ratio FROM metrics
  WHERE baseline > 0 AND impressions >= 50 AND spike_ratio >= 3.0
), runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY query ORDER BY date) AS INTEGER) AS run_key
  FROM spikes
), episodes AS (
  SELECT query, min(date) AS trend_onset_date, max(date) AS last_spike_date,
         CAST(count(*) AS INTEGER) AS run_days, max(impressions) AS peak_impressions,
         CAST(printf('%.2f', max(spike_ratio)) AS DOUBLE) AS spike_ratio
  FROM runs GROUP BY query, run_key HAVING count(*) >= 2
), trends AS (
  SELECT query, trend_onset_date, peak_impressions, spike_ratio FROM episodes
)"""

SERIES = series_ctes()

STOP_WORDS_SQL = ("['a','an','the','and','or','but','in','on','at','to','for','of','with','by',"
                  "'from','is','was','are','were','be','been','have','has','had','do','does',"
                  "'did','will','would','could','should','may','might','can','this','that','it',"
                  "'its','he','she','we','they','what','who','how','when','where']")


def tokens_sql(text: str) -> str:
    """Distinct sorted keyword tokens of a text expression."""
    return (f"list_sort(list_distinct(list_filter("
            f"regexp_extract_all(lower(coalesce({text}, '')), '[\\pL\\pN_]+'), "
            f"lambda w: regexp_full_match(w, '[a-z]{{2,}}') AND NOT list_contains({STOP_WORDS_SQL}, w))))")


def instant_sql(text: str) -> str:
    """ISO 8601 text to an instant; text without an offset is UTC."""
    t = f"trim({text})"
    return (f"CASE WHEN regexp_matches({t}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
            f"THEN TRY_CAST({t} AS TIMESTAMPTZ) ELSE TRY_CAST({t} || '+00:00' AS TIMESTAMPTZ) END")


def gap_sql(instant: str, onset: str) -> str:
    return f"((epoch_us({instant}) - epoch_us(CAST({onset} AS TIMESTAMP))) / 1e6 / 3600.0)"


def round_sql(x: str, places: int) -> str:
    return f"(CAST(printf('%.{places}f', {x}) AS DOUBLE) + 0.0)"


def status_sql(g: str) -> str:
    return (f"CASE WHEN {g} < -72 THEN 'ahead_of_trend' WHEN {g} < -24 THEN 'proactive' "
            f"WHEN {g} < 0 THEN 'same_day_before' WHEN {g} <= 24 THEN 'within_24h' "
            f"WHEN {g} <= 72 THEN 'within_3_days' WHEN {g} <= 168 THEN 'within_week' "
            f"WHEN {g} IS NOT NULL THEN 'late' END")


ARTICLES = f"""scanned AS (
  SELECT article_id, headline, dek, url_slug, {instant_sql('display_date')} AS display_date,
         primary_section, author_bylines, canonical_url, published_status
  FROM articles
), recent AS (
  SELECT * FROM scanned WHERE display_date >= TIMESTAMPTZ '2024-09-05 00:00:00+00:00'
), eligible AS (
  SELECT * EXCLUDE (published_status) FROM recent
  WHERE published_status = 'PUBLISHED' AND headline IS NOT NULL AND primary_section IS NOT NULL
    AND primary_section NOT IN ('Obituaries', 'Games', 'Puzzles', 'Weather', 'Wires')
)"""

MATCHING_TEMPLATE = f"""matchable AS (
  SELECT *, len(tokens) AS n_tokens FROM (SELECT *, {tokens_sql('query')} AS tokens FROM trends)
  WHERE len(tokens) > 0
), art_tok AS (
  SELECT *, {tokens_sql("coalesce(headline, '') || ' ' || replace(coalesce(url_slug, ''), '-', ' ')")} AS a_tokens
  FROM eligible
), window_pairs AS (
  SELECT m.query, m.trend_onset_date, m.spike_ratio, m.peak_impressions, m.tokens AS q_tokens,
         a.article_id, a.headline, a.primary_section, a.author_bylines, a.canonical_url,
         a.display_date, a.a_tokens,
         {gap_sql('a.display_date', 'm.trend_onset_date')} AS gap_hours_raw
  FROM matchable m JOIN art_tok a
    ON epoch_us(a.display_date) BETWEEN epoch_us(CAST(m.trend_onset_date AS TIMESTAMP)) - 7 * 86400000000
                                    AND epoch_us(CAST(m.trend_onset_date AS TIMESTAMP)) + 14 * 86400000000
), scored AS (
  SELECT *, CAST(len(list_intersect(q_tokens, a_tokens)) AS INTEGER) AS shared_tokens,
         CASE WHEN len(q_tokens) = 0 OR len(a_tokens) = 0 THEN 0.0
              ELSE len(list_intersect(q_tokens, a_tokens))
                   / len(list_distinct(list_concat(q_tokens, a_tokens))) END AS score
  FROM window_pairs
), candidates AS (
  SELECT * FROM scored WHERE score >= 0.05
), {{matches}}, matched_rows AS (
  SELECT query, trend_onset_date, spike_ratio, peak_impressions, article_id, headline,
         primary_section, author_bylines, canonical_url, display_date AS publish_date,
         {round_sql('gap_hours_raw', 1)} AS gap_hours, {round_sql('score', 3)} AS match_score,
         {status_sql('gap_hours_raw')} AS gap_status
  FROM matches
), uncovered AS (
  SELECT query, trend_onset_date, spike_ratio, peak_impressions,
         CAST(NULL AS VARCHAR) AS article_id, CAST(NULL AS VARCHAR) AS headline,
         CAST(NULL AS VARCHAR) AS primary_section, CAST(NULL AS VARCHAR) AS author_bylines,
         CAST(NULL AS VARCHAR) AS canonical_url, CAST(NULL AS TIMESTAMPTZ) AS publish_date,
         CAST(NULL AS DOUBLE) AS gap_hours, 0.0 AS match_score, 'no_coverage' AS gap_status
  FROM matchable m
  WHERE NOT EXISTS (SELECT 1 FROM matches x
                    WHERE x.query = m.query AND x.trend_onset_date = m.trend_onset_date)
), coverage AS (
  SELECT * FROM matched_rows UNION ALL SELECT * FROM uncovered
)"""


JACCARD_MATCHES = "matches AS (\n  SELECT * FROM candidates WHERE score >= 0.15\n)"

# Replies of the recorded model: the latest reply per pair, and the trends whose call failed.
MODEL_VERDICTS = """latest AS (
  SELECT query, trend_onset_date, article_id, answer FROM (
    SELECT *, row_number() OVER (PARTITION BY query, trend_onset_date, article_id
                                 ORDER BY answered_at DESC NULLS LAST, answer_id DESC) AS rn
    FROM model_answers) WHERE rn = 1
), failed AS (
  SELECT DISTINCT query, trend_onset_date FROM model_answers WHERE failed
), verdicts AS (
  SELECT c.query, c.trend_onset_date, c.article_id, c.score,
         f.query IS NOT NULL AS trend_failed,
         CASE WHEN f.query IS NULL
              THEN coalesce(starts_with(lower(trim(l.answer, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'yes'), false)
         END AS verdict
  FROM candidates c
  LEFT JOIN latest l USING (query, trend_onset_date, article_id)
  LEFT JOIN failed f USING (query, trend_onset_date)
)"""

MODEL_MATCHES = MODEL_VERDICTS + """, matches AS (
  SELECT c.* FROM candidates c JOIN verdicts v USING (query, trend_onset_date, article_id)
  WHERE (NOT v.trend_failed AND v.verdict) OR (v.trend_failed AND c.score >= 0.15)
)"""


def matching_ctes(matches: str = JACCARD_MATCHES) -> str:
    return MATCHING_TEMPLATE.replace("{matches}", matches)


MATCHING = matching_ctes()

# Python's str.strip() white space, for DuckDB regular expressions.
WS_CLASS = (r"[\s\x{0B}\x{A0}\x{85}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
            r"\x{205F}\x{3000}\x{1C}-\x{1F}]")


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
