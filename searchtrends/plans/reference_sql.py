"""DuckDB statements that state what several jobs return, over tables registered as views.

They are independent formulations (plain windows over whole keys, no
bucketing) used by the tests to check the Spark jobs.  Times are taken
as ``epoch_us(ts) // 1000`` because DuckDB's millisecond extraction
rounds, while the jobs truncate.
"""

from __future__ import annotations

# Search events of the click table, instants, points and slopes with the zero rule.
_CLICK_EVENTS = r"""
events AS (
  SELECT click_id,
         lower(trim(regexp_replace(regexp_replace(query, '[ \t\n\x0B\f\r]+', ' ', 'g'), '[^A-Za-z0-9_ ]', '', 'g'))) AS key,
         epoch_us(query_time) // 1000 AS ts_ms
  FROM query_clicks
  WHERE query IS NOT NULL AND query_time IS NOT NULL
)"""

_SERIES = r"""
instants AS (
  SELECT key, ts_ms, count(*) AS hits FROM events GROUP BY key, ts_ms
),
pairs AS (
  SELECT key, ts_ms, hits,
         lead(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms) AS next_ts_ms,
         lead(hits) OVER (PARTITION BY key ORDER BY ts_ms) AS next_hits,
         row_number() OVER (PARTITION BY key ORDER BY ts_ms) - 1 AS x
  FROM instants
),
points AS (
  SELECT key, x, ts_ms, next_ts_ms, 1e9 * ((hits + next_hits) / 2) / (next_ts_ms - ts_ms) AS y
  FROM pairs WHERE next_ts_ms IS NOT NULL
),
fits AS (
  SELECT key, count(*) AS n, avg(y) AS mean_y, sum(y) AS sum_y, regr_slope(y, x) AS raw_slope
  FROM points GROUP BY key
),
slopes AS (
  SELECT key, n,
         CASE WHEN n = 1 THEN 0.0
              WHEN abs(raw_slope) * n <= 1e-12 * mean_y THEN 0.0
              ELSE raw_slope END AS slope
  FROM fits
)"""

_RANKED = r"""
growing AS (
  SELECT 'increasing' AS direction, CAST(row_number() OVER (ORDER BY slope DESC, key) AS INTEGER) AS rank, key, n, slope
  FROM (SELECT * FROM slopes WHERE slope > 0 ORDER BY slope DESC, key LIMIT 10)
),
declining AS (
  SELECT 'declining' AS direction, CAST(row_number() OVER (ORDER BY slope, key) AS INTEGER) AS rank, key, n, slope
  FROM (SELECT * FROM slopes WHERE slope < 0 ORDER BY slope, key LIMIT 10)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


SEARCH_TRENDS_SQL = _with(_CLICK_EVENTS, _SERIES, _RANKED) + (
    "SELECT * FROM growing UNION ALL SELECT * FROM declining"
)

CLICK_SEARCH_EVENTS_SQL = _with(_CLICK_EVENTS) + "SELECT click_id, key, ts_ms FROM events"

HITS_PER_INSTANT_SQL = _with(_CLICK_EVENTS, _SERIES) + "SELECT key, ts_ms, hits FROM instants"

ADJACENT_INSTANTS_SQL = _with(_CLICK_EVENTS, _SERIES) + (
    "SELECT key, ts_ms, hits, next_ts_ms, next_hits FROM pairs WHERE next_ts_ms IS NOT NULL"
)

INTERVAL_RATES_SQL = _with(_CLICK_EVENTS, _SERIES) + "SELECT key, ts_ms, next_ts_ms, y FROM points"

RATE_POINTS_SQL = _with(_CLICK_EVENTS, _SERIES) + "SELECT key, x, y FROM points"

RATE_TOTALS_SQL = _with(_CLICK_EVENTS, _SERIES) + "SELECT key, sum_y, n FROM fits"

RATE_MEANS_SQL = _with(_CLICK_EVENTS, _SERIES) + "SELECT key, (n - 1) / 2 AS mean_x, sum_y / n AS mean_y FROM fits"

TREND_SLOPES_SQL = _with(_CLICK_EVENTS, _SERIES) + "SELECT key, n, slope FROM slopes"

TREND_DIRECTION_SQL = _with(_CLICK_EVENTS, _SERIES) + (
    "SELECT key, n, slope, CASE WHEN slope < 0 THEN 'declining' ELSE 'increasing' END AS direction "
    "FROM slopes WHERE slope <> 0"
)

FLAT_TREND_KEYS_SQL = _with(_CLICK_EVENTS, _SERIES) + (
    "SELECT key, n, CASE WHEN n = 1 THEN 'single_point' ELSE 'level' END AS reason FROM slopes WHERE slope = 0"
)

TOP_GROWING_SQL = _with(_CLICK_EVENTS, _SERIES, _RANKED) + "SELECT rank, key, n, slope, direction FROM growing"

TOP_DECLINING_SQL = _with(_CLICK_EVENTS, _SERIES, _RANKED) + "SELECT rank, key, n, slope, direction FROM declining"

TREND_RANKING_FULL_SQL = _with(_CLICK_EVENTS, _SERIES) + (
    "SELECT CASE WHEN slope < 0 THEN 'declining' ELSE 'increasing' END AS direction, "
    "row_number() OVER (PARTITION BY slope < 0 ORDER BY CASE WHEN slope < 0 THEN slope ELSE -slope END, key) AS rank, "
    "key, n, slope FROM slopes WHERE slope <> 0"
)

KEY_ACTIVITY_SUMMARY_SQL = _with(_CLICK_EVENTS, _SERIES) + (
    "SELECT key, CAST(sum(hits) AS BIGINT) AS events, count(*) AS instants, min(ts_ms) AS first_ts_ms, "
    "max(ts_ms) AS last_ts_ms, count(*) >= 3 AS rankable FROM instants GROUP BY key"
)

SERIES_LENGTH_HISTOGRAM_SQL = _with(_CLICK_EVENTS, _SERIES) + (
    "SELECT instants, count(*) AS keys, CAST(sum(events) AS BIGINT) AS events FROM "
    "(SELECT key, count(*) AS instants, sum(hits) AS events FROM instants GROUP BY key) GROUP BY instants"
)

GAP_SLOPES_SQL = _with(_CLICK_EVENTS) + r"""
, gaps AS (
  SELECT key, row_number() OVER (PARTITION BY key ORDER BY ts_ms) - 1 AS x,
         lead(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms) - ts_ms AS gap_ms
  FROM events
), g AS (SELECT * FROM gaps WHERE gap_ms IS NOT NULL)
SELECT key, count(*) AS n,
       CAST(6 * (2 * sum(CAST(x AS HUGEINT) * gap_ms) - (count(*) - 1) * sum(CAST(gap_ms AS HUGEINT))) AS DOUBLE)
       / CAST(count(*) * (count(*) * count(*) - 1) AS DOUBLE) AS slope
FROM g GROUP BY key HAVING count(*) >= 2
"""

_NORMALIZED = (
    "lower(trim(regexp_replace(regexp_replace(query, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), '[^A-Za-z0-9_ ]', '', 'g')))"
)


def _events(key_expr: str, time_col: str, where: str, source: str = "query_clicks") -> str:
    return (
        f"\nevents AS (\n  SELECT {key_expr} AS key, epoch_us({time_col}) // 1000 AS ts_ms\n"
        f"  FROM {source}\n  WHERE {where}\n)"
    )


def _ranking(events_cte: str, min_points: int = 1) -> str:
    kept = "slopes" if min_points <= 1 else f"(SELECT * FROM slopes WHERE n >= {min_points})"
    ranked = _RANKED.replace("FROM slopes", f"FROM {kept}")
    return _with(events_cte, _SERIES, ranked) + "SELECT * FROM growing UNION ALL SELECT * FROM declining"


CLICK_TIME_TRENDS_SQL = _ranking(_events(_NORMALIZED, "click_time", "query IS NOT NULL AND click_time IS NOT NULL"))

CATEGORY_TRENDS_SQL = _ranking(_events("category", "query_time", "query_time IS NOT NULL"))

TREND_SLOPES_MIN_SUPPORT_SQL = _ranking(_CLICK_EVENTS, min_points=5)

SEARCH_TRENDS_DISTINCT_CLICKS_SQL = _ranking(
    _events(
        _NORMALIZED,
        "query_time",
        "query IS NOT NULL AND query_time IS NOT NULL",
        "(SELECT DISTINCT ON (click_id) * FROM query_clicks)",
    )
)

DEPARTMENT_TRENDS_SQL = _with(
    _events(
        "department",
        "query_time",
        "query_time IS NOT NULL",
        "query_clicks JOIN categories ON category = category_code",
    ),
    _SERIES,
) + "SELECT key AS department, n, slope FROM slopes"

TREND_SLOPES_IN_RANGE_SQL = _with(
    _events(
        _NORMALIZED,
        "query_time",
        "query IS NOT NULL AND query_time >= TIMESTAMP '2026-04-01' AND query_time < TIMESTAMP '2026-05-01'",
    ),
    _SERIES,
) + "SELECT key, n, slope FROM slopes"

TREND_SLOPES_BY_COUNTRY_SQL = _with(
    _events("{'key': " + _NORMALIZED + ", 'country': country}", "query_time", "query IS NOT NULL AND query_time IS NOT NULL"),
    _SERIES,
) + "SELECT key.key AS key, key.country AS country, n, slope FROM slopes"

CATEGORY_KEY_TRENDS_SQL = _with(
    _events(
        "{'key': " + _NORMALIZED + ", 'department': department}",
        "query_time",
        "query IS NOT NULL AND query_time IS NOT NULL",
        "query_clicks JOIN categories ON category = category_code",
    ),
    _SERIES,
) + "SELECT key.department AS department, key.key AS key, n, slope FROM slopes"

FITTABLE_KEYS_SQL = _with(_CLICK_EVENTS, _SERIES) + "SELECT key, sum_y, n FROM fits WHERE n >= 2"

CENTERED_POINTS_SQL = _with(_CLICK_EVENTS, _SERIES) + (
    "SELECT key, x, y, x - (n - 1) / 2 AS dx, y - sum_y / n AS dy FROM points JOIN fits USING (key)"
)

ARRIVAL_GAPS_SQL = _with(_CLICK_EVENTS) + (
    "SELECT * FROM (SELECT key, row_number() OVER (PARTITION BY key ORDER BY ts_ms) - 1 AS x, "
    "lead(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms) - ts_ms AS gap_ms FROM events) WHERE gap_ms IS NOT NULL"
)

WEEKLY_TREND_SLOPES_SQL = _with(
    _events(
        "{'key': " + _NORMALIZED + ", 'week': CAST(date_trunc('week', query_time) AS DATE)}",
        "query_time",
        "query IS NOT NULL AND query_time IS NOT NULL",
    ),
    _SERIES,
) + "SELECT key.key AS key, key.week AS week, n, slope FROM slopes"

TREND_SHIFT_BETWEEN_MONTHS_SQL = _with(
    _events(
        "{'key': " + _NORMALIZED + ", 'month': CASE WHEN month(query_time) = 3 THEN 'march' ELSE 'may' END}",
        "query_time",
        "query IS NOT NULL AND ((query_time >= TIMESTAMP '2026-03-01' AND query_time < TIMESTAMP '2026-04-01') "
        "OR (query_time >= TIMESTAMP '2026-05-01' AND query_time < TIMESTAMP '2026-06-01'))",
    ),
    _SERIES,
) + (
    "SELECT key, march_slope, may_slope, may_slope - march_slope AS shift FROM ("
    "SELECT key.key AS key, max(CASE WHEN key.month = 'march' THEN slope END) AS march_slope, "
    "max(CASE WHEN key.month = 'may' THEN slope END) AS may_slope FROM slopes GROUP BY key.key)"
)

# Whole ms for the rate to change by one, and that in days, hours and minutes.
# Not in REFERENCE_SQL: truncating 1e9 / |slope| to whole ms turns the last
# bits of a nearly flat slope into a 1 ms difference, so the tests compare
# these statements with a tolerance instead of exactly.
_PERIODS = r"""
periods AS (
  SELECT key, slope, period_ms,
         CASE WHEN period_ms IS NOT NULL THEN
              (CASE WHEN period_ms // 86400000 > 0 THEN (period_ms // 86400000) || ' days, ' ELSE '' END)
           || (CASE WHEN period_ms % 86400000 // 3600000 > 0 THEN (period_ms % 86400000 // 3600000) || ' hours and ' ELSE '' END)
           || (CASE WHEN period_ms % 3600000 // 60000 > 0 THEN (period_ms % 3600000 // 60000) || ' minutes ' ELSE '' END)
         END AS period_text
  FROM (SELECT key, slope,
               CASE WHEN 1e9 / abs(slope) < 9223372036854775808.0 THEN CAST(floor(1e9 / abs(slope)) AS BIGINT) END AS period_ms
        FROM slopes WHERE slope <> 0)
)"""

TREND_PERIODS_SQL = _with(_CLICK_EVENTS, _SERIES, _PERIODS) + "SELECT key, slope, period_ms, period_text FROM periods"

EXPLAIN_TRENDS_SQL = _with(_CLICK_EVENTS, _SERIES, _PERIODS) + (
    "SELECT key, slope, slope / 1e9 AS change, direction, "
    "'The average number of users per millisecond that search for \"' || key || '\"appears to be ' || direction "
    "|| ' by 1 every ' || period_text AS explanation "
    "FROM (SELECT *, CASE WHEN slope < 0 THEN 'declining' ELSE 'increasing' END AS direction FROM periods)"
)

DAILY_KEY_HITS_SQL = _with(_CLICK_EVENTS) + (
    "SELECT key, CAST(to_timestamp(ts_ms / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS hits, "
    "count(DISTINCT ts_ms) AS instants FROM events GROUP BY ALL"
)

HOT_SEARCH_KEYS_SQL = _with(_CLICK_EVENTS) + (
    "SELECT CAST(row_number() OVER (ORDER BY events DESC, key) AS INTEGER) AS rank, key, events, "
    "events / (SELECT count(*) FROM events) AS share, instants FROM "
    "(SELECT key, count(*) AS events, count(DISTINCT ts_ms) AS instants FROM events GROUP BY key "
    "ORDER BY events DESC, key LIMIT 20)"
)

QUERY_SURFACE_FORMS_SQL = (
    f"SELECT key, query, clicks, CAST(sum(clicks) OVER (PARTITION BY key) AS BIGINT) AS key_clicks FROM "
    f"(SELECT {_NORMALIZED} AS key, query, count(*) AS clicks FROM query_clicks WHERE query IS NOT NULL GROUP BY ALL)"
)

EMPTY_KEY_QUERIES_SQL = (
    f"SELECT query, count(*) AS clicks, count(query_time) AS timed FROM query_clicks "
    f"WHERE query IS NOT NULL AND {_NORMALIZED} = '' GROUP BY query"
)

UNKNOWN_CATEGORY_CLICKS_SQL = (
    "SELECT category, count(*) AS clicks, min(click_time) AS first_click, max(click_time) AS last_click "
    "FROM query_clicks WHERE category NOT IN (SELECT category_code FROM categories) GROUP BY category"
)

NORMALIZED_QUERIES_SQL = f"SELECT click_id, query, {_NORMALIZED} AS key FROM query_clicks WHERE query IS NOT NULL"

SEARCH_LOG_LINES_SQL = (
    "SELECT source_file, line_no, line, line = "
    "'user;sku;category;query;click_time;query_time;city;country;location;time_spent' AS is_header FROM search_log"
)

SEARCH_LOG_FIELDS_SQL = (
    "SELECT source_file, line_no, p[4] AS raw_query, p[6] AS raw_time FROM "
    "(SELECT source_file, line_no, string_split(line, ';') AS p FROM search_log) "
    "WHERE len(p) >= 6 AND NOT list_contains(p[1:6], '')"
)

MALFORMED_LOG_LINES_SQL = (
    "SELECT source_file, line_no, line, CASE WHEN len(p) < 6 THEN 'too_few_fields' ELSE 'empty_field' END AS reason "
    "FROM (SELECT source_file, line_no, line, string_split(line, ';') AS p FROM search_log) "
    "WHERE len(p) < 6 OR list_contains(p[1:6], '')"
)

REDELIVERED_LOG_LINES_SQL = (
    "SELECT line, count(*) AS copies, min(source_file) AS first_file, max(source_file) AS last_file "
    "FROM search_log WHERE line <> "
    "'user;sku;category;query;click_time;query_time;city;country;location;time_spent' "
    "AND regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]', '', 'g') <> '' GROUP BY line HAVING count(*) >= 2"
)

REFERENCE_SQL = {
    "search_trends": SEARCH_TRENDS_SQL,
    "click_search_events": CLICK_SEARCH_EVENTS_SQL,
    "hits_per_instant": HITS_PER_INSTANT_SQL,
    "adjacent_instants": ADJACENT_INSTANTS_SQL,
    "interval_rates": INTERVAL_RATES_SQL,
    "rate_points": RATE_POINTS_SQL,
    "rate_totals": RATE_TOTALS_SQL,
    "rate_means": RATE_MEANS_SQL,
    "trend_slopes": TREND_SLOPES_SQL,
    "trend_direction": TREND_DIRECTION_SQL,
    "flat_trend_keys": FLAT_TREND_KEYS_SQL,
    "top_growing": TOP_GROWING_SQL,
    "top_declining": TOP_DECLINING_SQL,
    "trend_ranking_full": TREND_RANKING_FULL_SQL,
    "key_activity_summary": KEY_ACTIVITY_SUMMARY_SQL,
    "series_length_histogram": SERIES_LENGTH_HISTOGRAM_SQL,
    "gap_slopes": GAP_SLOPES_SQL,
    "click_time_trends": CLICK_TIME_TRENDS_SQL,
    "category_trends": CATEGORY_TRENDS_SQL,
    "trend_slopes_min_support": TREND_SLOPES_MIN_SUPPORT_SQL,
    "search_trends_distinct_clicks": SEARCH_TRENDS_DISTINCT_CLICKS_SQL,
    "department_trends": DEPARTMENT_TRENDS_SQL,
    "trend_slopes_in_range": TREND_SLOPES_IN_RANGE_SQL,
    "trend_slopes_by_country": TREND_SLOPES_BY_COUNTRY_SQL,
    "category_key_trends": CATEGORY_KEY_TRENDS_SQL,
    "daily_key_hits": DAILY_KEY_HITS_SQL,
    "fittable_keys": FITTABLE_KEYS_SQL,
    "centered_points": CENTERED_POINTS_SQL,
    "arrival_gaps": ARRIVAL_GAPS_SQL,
    "weekly_trend_slopes": WEEKLY_TREND_SLOPES_SQL,
    "trend_shift_between_months": TREND_SHIFT_BETWEEN_MONTHS_SQL,
    "hot_search_keys": HOT_SEARCH_KEYS_SQL,
    "query_surface_forms": QUERY_SURFACE_FORMS_SQL,
    "empty_key_queries": EMPTY_KEY_QUERIES_SQL,
    "unknown_category_clicks": UNKNOWN_CATEGORY_CLICKS_SQL,
    "normalized_queries": NORMALIZED_QUERIES_SQL,
    "search_log_lines": SEARCH_LOG_LINES_SQL,
    "search_log_fields": SEARCH_LOG_FIELDS_SQL,
    "malformed_log_lines": MALFORMED_LOG_LINES_SQL,
    "redelivered_log_lines": REDELIVERED_LOG_LINES_SQL,
}
