"""Reference SQL for DuckDB, written independently of the Spark code.

Each constant states what one job returns, over views named ``listings``,
``geocodes`` and ``stopwords``.  Tests run both and compare.  DuckDB's regex
engine is RE2, whose ``\\w``, ``\\s`` and ``\\b`` are ASCII-only, so the
Unicode classes of the Spark patterns are spelled out here.
"""

from __future__ import annotations

from eventlens.functions.text import TOPIC_RULES

# Java's Unicode word character: letters, letter numbers, marks, decimal digits,
# connector punctuation and the two joiners.
_W = r"\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}\x{200C}\x{200D}"
# Unicode White_Space.
_WS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
# ASCII punctuation without the comma, and without the backslash.
_PUNCT_NO_COMMA = r"[\x21-\x2B\x2D-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
_PUNCT_NO_BACKSLASH = r"[\x21-\x2F\x3A-\x40\x5B\x5D-\x60\x7B-\x7E]"
_ONLINE = rf"(?i)(^|[^{_W}])(virtual|online)([^{_W}]|$)"
_TOKEN = rf"[{_W}][{_W}']*"
_WEEKDAYS = "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"


def _clean(x: str) -> str:
    step1 = f"regexp_replace({x}, '{_PUNCT_NO_COMMA}', '', 'g')"
    step2 = f"trim(regexp_replace(replace({step1}, 'Â·', ','), '{_WS}', ' ', 'g'), ' ')"
    return f"(CASE WHEN regexp_matches({step2}, '{_ONLINE}') THEN 'Online' ELSE {step2} END)"


def _topic(x: str) -> str:
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains(lower({x}), '{k}')" for k in kws) + f" THEN '{name}'"
        for name, kws in TOPIC_RULES
    )
    return f"(CASE {whens} ELSE 'Other' END)"


def _event_date(s: str) -> str:
    head = f"split_part({s}, 'T', 1)"
    return f"(CASE WHEN regexp_full_match({head}, '\\d{{4}}-\\d\\d-\\d\\d') THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END)"


def _local(s: str) -> str:
    return (f"(CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(Z|[+-]\\d\\d:?\\d\\d)') "
            f"THEN try_strptime(substr({s}, 1, 19), '%Y-%m-%dT%H:%M:%S') END)")


def _instant(s: str) -> str:
    off = f"replace(substr({s}, 20), ':', '')"
    minutes = (f"(CASE WHEN substr({s}, 20) = 'Z' THEN 0 ELSE "
               f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(TRY_CAST(substr({off}, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr({off}, 4, 2) AS INTEGER)) END)")
    return f"(({_local(s)} - to_minutes(CAST({minutes} AS BIGINT))) AT TIME ZONE 'UTC')"


CURRENT = """
current_listings AS (
  SELECT row_id, event_key, source_file, scraped_at, event_name, category, starts_at_raw, location_raw, host,
         attendees, snapshots
  FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY scraped_at DESC, row_id DESC) AS rn,
               count(*) OVER (PARTITION BY event_key) AS snapshots
        FROM listings) WHERE rn = 1)"""

BEST = """
best_geo AS (
  SELECT query, latitude, longitude, geocoded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY geocoded_at DESC, latitude, longitude) AS rn
        FROM geocodes
        WHERE result_rank = 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND NOT isnan(latitude) AND NOT isnan(longitude)) WHERE rn = 1)"""

ENRICHED = CURRENT + "," + BEST + f""",
cleaned AS (SELECT *, {_clean('location_raw')} AS location FROM current_listings),
enriched_raw AS (
  SELECT c.event_key, c.row_id, c.event_name, c.category, c.host, c.attendees,
         {_event_date('c.starts_at_raw')} AS event_date,
         CAST(date_trunc('month', {_event_date('c.starts_at_raw')}) AS DATE) AS event_month,
         {_local('c.starts_at_raw')} AS starts_at_local,
         strftime({_local('c.starts_at_raw')}, '%H:%M:%S') AS local_time,
         dayname({_local('c.starts_at_raw')}) AS weekday,
         c.location, b.latitude, b.longitude,
         CASE WHEN contains(lower(c.location), 'online') THEN 'Online' ELSE 'In-Person' END AS mode,
         {_topic('c.event_name')} AS topic,
         c.starts_at_raw
  FROM cleaned c LEFT JOIN best_geo b ON b.query = c.location AND lower(c.location) <> 'online'),
enriched AS (SELECT * EXCLUDE (starts_at_raw) FROM enriched_raw)"""


def _with(body: str, ctes: str = ENRICHED) -> str:
    return f"WITH {ctes}\n{body}"


MERGE_LISTING_SNAPSHOTS_SQL = _with("SELECT * FROM current_listings", CURRENT)
BEST_GEOCODES_SQL = _with("SELECT * FROM best_geo", BEST)
GEOCODE_LISTINGS_SQL = _with("SELECT event_key, row_id, location, latitude, longitude FROM enriched")
ENRICH_LISTINGS_SQL = _with("SELECT * FROM enriched")

PARSE_START_TIMES_SQL = f"""
SELECT s AS starts_at_raw,
       CASE WHEN contains(s, 'T') THEN split_part(s, 'T', 2) END AS time_text,
       {_event_date('s')} AS event_date,
       CAST(date_trunc('month', {_event_date('s')}) AS DATE) AS event_month,
       {_local('s')} AS starts_at_local,
       {_instant('s')} AS starts_at,
       strftime({_local('s')}, '%H:%M:%S') AS local_time,
       dayname({_local('s')}) AS weekday
FROM (SELECT DISTINCT starts_at_raw AS s FROM listings WHERE starts_at_raw IS NOT NULL)"""

CLEAN_LOCATIONS_SQL = f"""
SELECT location_raw, {_clean('location_raw')} AS location
FROM (SELECT DISTINCT location_raw FROM listings WHERE location_raw IS NOT NULL)"""

ATTENDANCE_MODES_SQL = f"""
SELECT location,
       CASE WHEN contains(lower(location), 'online') THEN 'Online' ELSE 'In-Person' END AS mode_contains,
       CASE WHEN lower(location) = 'online' THEN 'Online' ELSE 'In-Person' END AS mode_equals,
       CASE WHEN contains(location, 'Online') THEN 'Online' ELSE 'In-Person' END AS mode_exact_case
FROM (SELECT DISTINCT {_clean('location_raw')} AS location FROM listings WHERE location_raw IS NOT NULL)"""

CLASSIFY_TOPICS_SQL = f"""
SELECT event_name, {_topic('event_name')} AS topic
FROM (SELECT DISTINCT event_name FROM listings WHERE event_name IS NOT NULL)"""

UNRESOLVED_LOCATIONS_SQL = _with("""
SELECT location, count(*) AS event_count FROM cleaned
WHERE location IS NOT NULL AND lower(location) <> 'online'
  AND location NOT IN (SELECT query FROM best_geo)
GROUP BY location""")

FILTER_CATEGORY_SQL = _with("SELECT event_key, row_id, category FROM enriched")
SEGMENT_LISTINGS_SQL = _with("SELECT event_key, row_id, topic, mode FROM enriched")

MAP_MARKERS_SQL = _with("""
SELECT event_key, row_id, latitude, longitude,
       CASE category WHEN 'Business' THEN 'blue' WHEN 'Entertainment' THEN 'red' WHEN 'Other' THEN 'orange'
            ELSE 'gray' END AS color,
       event_name || ' (' || category || ')' AS tooltip,
       event_name, location, category, attendees
FROM enriched WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")

MAP_CENTER_SQL = _with("""
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude
FROM enriched WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")

OVERVIEW_KPIS_SQL = _with("""
SELECT count(*) AS total_events, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS total_attendees FROM enriched""")

AVG_ATTENDANCE_BY_CATEGORY_SQL = _with("""
SELECT category, avg(attendees) AS avg_attendance FROM enriched WHERE category IS NOT NULL GROUP BY category""")

EVENT_COUNT_BY_CATEGORY_SQL = _with("""
SELECT category, count(*) AS event_count FROM enriched WHERE category IS NOT NULL GROUP BY category""")

ATTENDEES_BY_CATEGORY_SQL = _with("""
SELECT category, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees
FROM enriched WHERE category IS NOT NULL GROUP BY category""")

TOPIC_COUNTS_BY_CATEGORY_SQL = _with("""
SELECT category, topic, count(*) AS event_count FROM enriched
WHERE category IN ('Business', 'Entertainment', 'Other') GROUP BY category, topic""")

EVENTS_PER_DATE_SQL = _with("""
SELECT event_date, count(*) AS event_count FROM enriched WHERE event_date IS NOT NULL GROUP BY event_date""")

ATTENDEES_BY_WEEKDAY_CATEGORY_SQL = _with(f"""
SELECT weekday, CAST(list_position({_WEEKDAYS}, weekday) AS INTEGER) AS weekday_no, category,
       CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees
FROM enriched WHERE weekday IS NOT NULL AND category IS NOT NULL GROUP BY weekday, category""")

EVENTS_BY_WEEKDAY_CATEGORY_SQL = _with(f"""
SELECT weekday, CAST(list_position({_WEEKDAYS}, weekday) AS INTEGER) AS weekday_no, category,
       count(*) AS event_count
FROM enriched WHERE weekday IS NOT NULL AND category IS NOT NULL GROUP BY weekday, category""")

_DENSE = ENRICHED + f""",
days AS (SELECT unnest({_WEEKDAYS}) AS weekday),
cats AS (SELECT DISTINCT category FROM enriched WHERE category IS NOT NULL),
dense AS (
  SELECT d.weekday, CAST(list_position({_WEEKDAYS}, d.weekday) AS INTEGER) AS weekday_no, c.category,
         CAST(coalesce((SELECT sum(e.attendees) FROM enriched e WHERE e.category = c.category AND e.weekday = d.weekday), 0) AS BIGINT) AS attendees,
         (SELECT count(*) FROM enriched e WHERE e.category = c.category AND e.weekday = d.weekday) AS event_count
  FROM cats c, days d)"""

WEEKDAY_CATEGORY_DENSE_SQL = _with("SELECT * FROM dense", _DENSE)


def _extremes(fn: str) -> str:
    return _with(f"""
SELECT category,
       (SELECT string_agg(weekday, ', ' ORDER BY weekday_no) FROM dense d2
         WHERE d2.category = g.category AND d2.attendees = g.attendees) AS days_by_attendees,
       attendees,
       (SELECT string_agg(weekday, ', ' ORDER BY weekday_no) FROM dense d3
         WHERE d3.category = g.category AND d3.event_count = g.event_count) AS days_by_events,
       event_count
FROM (SELECT category, {fn}(attendees) AS attendees, {fn}(event_count) AS event_count FROM dense GROUP BY category) g""", _DENSE)


BEST_DAYS_SQL = _extremes("max")
WORST_DAYS_SQL = _extremes("min")

MODE_SHARE_SQL = _with("""
SELECT mode, event_count, CAST(event_count AS DOUBLE) / sum(event_count) OVER () * 100 AS percentage
FROM (SELECT CASE WHEN lower(location) = 'online' THEN 'Online' ELSE 'In-Person' END AS mode, count(*) AS event_count
      FROM enriched GROUP BY 1)""")

CATEGORY_MODE_SHARE_SQL = _with("""
SELECT category, mode, event_count, attendees,
       CAST(event_count AS DOUBLE) / sum(event_count) OVER (PARTITION BY category) * 100 AS percentage
FROM (SELECT category, mode, count(*) AS event_count, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees
      FROM enriched WHERE category IS NOT NULL GROUP BY category, mode)""")


def _ranked(direction: str) -> str:
    return _with(f"""
SELECT mode, CAST(rk AS INTEGER) AS rank, event_key, row_id, event_name, attendees, category
FROM (SELECT *, row_number() OVER (PARTITION BY mode ORDER BY attendees {direction} NULLS LAST, row_id) AS rk
      FROM (SELECT CASE WHEN contains(location, 'Online') THEN 'Online' ELSE 'In-Person' END AS mode,
                   event_key, row_id, event_name, attendees, category FROM enriched))
WHERE rk <= 10""")


MOST_ATTENDED_SQL = _ranked("DESC")
LEAST_ATTENDED_SQL = _ranked("ASC")

TOP_HOSTS_BY_EVENTS_SQL = _with("""
SELECT host, count(*) AS event_count FROM enriched WHERE host IS NOT NULL
GROUP BY host ORDER BY event_count DESC, host LIMIT 10""")

TOP_HOSTS_BY_ATTENDANCE_SQL = _with("""
SELECT host, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees FROM enriched WHERE host IS NOT NULL
GROUP BY host ORDER BY attendees DESC, host LIMIT 10""")

HOST_EVENT_LISTS_SQL = _with("""
SELECT host, list(event_name ORDER BY row_id) AS events_hosted FROM enriched WHERE host IS NOT NULL GROUP BY host""")

TOP_HOSTS_WITH_EVENTS_SQL = _with("""
SELECT t.host, t.event_count, l.events_hosted
FROM (SELECT host, count(*) AS event_count FROM enriched WHERE host IS NOT NULL
      GROUP BY host ORDER BY event_count DESC, host LIMIT 10) t
JOIN (SELECT host, list(event_name ORDER BY row_id) AS events_hosted FROM enriched WHERE host IS NOT NULL GROUP BY host) l
  ON l.host = t.host""")

_TOP_HOST_ROWS = """
(SELECT * FROM enriched WHERE host IN (SELECT host FROM enriched WHERE host IS NOT NULL
                                        GROUP BY host ORDER BY count(*) DESC, host LIMIT 10))"""

TOP_HOST_EVENTS_SQL = _with(f"SELECT event_key, row_id, host, topic FROM {_TOP_HOST_ROWS}")

TOP_HOST_TOPIC_SHARE_SQL = _with(f"""
SELECT topic, event_count, CAST(event_count AS DOUBLE) / sum(event_count) OVER () * 100 AS percentage
FROM (SELECT topic, count(*) AS event_count FROM {_TOP_HOST_ROWS} GROUP BY topic)""")

HOST_ACTIVITY_SQL = _with("""
SELECT host, count(*) AS event_count, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees,
       count(*) FILTER (WHERE mode = 'Online') AS online_events,
       min(event_date) AS first_event_date, max(event_date) AS last_event_date,
       coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []) AS categories
FROM enriched WHERE host IS NOT NULL GROUP BY host""")

MONTHLY_CATEGORY_TRENDS_SQL = _with("""
SELECT event_month, category, count(*) AS event_count, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees
FROM enriched WHERE event_month IS NOT NULL AND category IS NOT NULL GROUP BY event_month, category""")

_GEO = ENRICHED + """,
geo AS (SELECT * FROM enriched WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
labels AS (SELECT latitude, longitude, arg_min(location, row_id) FILTER (WHERE location IS NOT NULL) AS location
           FROM geo GROUP BY latitude, longitude),
coord_totals AS (
  SELECT g.latitude, g.longitude, CAST(coalesce(sum(g.attendees), 0) AS BIGINT) AS attendees, count(*) AS event_count,
         coalesce(any_value(l.location), 'Unknown Location') AS location
  FROM geo g JOIN labels l ON l.latitude = g.latitude AND l.longitude = g.longitude
  GROUP BY g.latitude, g.longitude),
top_att AS (SELECT * FROM coord_totals ORDER BY attendees DESC, latitude, longitude LIMIT 10),
top_evt AS (SELECT * FROM coord_totals ORDER BY event_count DESC, latitude, longitude LIMIT 10),
top_names AS (SELECT location FROM top_att UNION SELECT location FROM top_evt
              EXCEPT SELECT 'Unknown Location'),
top_rows AS (SELECT * FROM enriched WHERE location IN (SELECT location FROM top_names)),
top_report AS (
  SELECT location, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees, count(*) AS event_count,
         round_even(CAST(coalesce(sum(attendees), 0) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_per_event,
         CAST(median(attendees) AS DOUBLE) AS median_attendees, max(attendees) AS max_attendees,
         min(attendees) AS min_attendees
  FROM top_rows GROUP BY location)"""

COORDINATE_LABELS_SQL = _with("SELECT * FROM labels", _GEO)

COORDINATE_ALIASES_SQL = _with("""
SELECT latitude, longitude, coalesce(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))), []) AS names,
       CAST(count(DISTINCT location) AS INTEGER) AS name_count, count(*) AS event_count
FROM geo GROUP BY latitude, longitude""", _GEO)

TOP_COORDINATES_BY_ATTENDANCE_SQL = _with("SELECT latitude, longitude, location, attendees FROM top_att", _GEO)
TOP_COORDINATES_BY_EVENTS_SQL = _with("SELECT latitude, longitude, location, event_count FROM top_evt", _GEO)
TOP_LOCATION_NAMES_SQL = _with("SELECT location FROM top_names", _GEO)
TOP_LOCATION_EVENTS_SQL = _with("SELECT event_key, row_id, location, attendees FROM top_rows", _GEO)
TOP_LOCATIONS_REPORT_SQL = _with("SELECT * FROM top_report", _GEO)

LOCATION_STATS_SQL = _with("""
SELECT location, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees, count(*) AS event_count,
       round_even(CAST(coalesce(sum(attendees), 0) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_per_event,
       CAST(median(attendees) AS DOUBLE) AS median_attendees, max(attendees) AS max_attendees,
       min(attendees) AS min_attendees
FROM enriched WHERE location IS NOT NULL GROUP BY location""")

LOCATION_METRICS_LONG_SQL = _with("""
SELECT location, metric, value FROM (
  SELECT location, 'attendees' AS metric, CAST(attendees AS DOUBLE) AS value FROM top_report UNION ALL
  SELECT location, 'avg_per_event', avg_per_event FROM top_report UNION ALL
  SELECT location, 'max_attendees', CAST(max_attendees AS DOUBLE) FROM top_report UNION ALL
  SELECT location, 'min_attendees', CAST(min_attendees AS DOUBLE) FROM top_report)""", _GEO)

VENUE_REPORTS_BY_COORDINATE_SQL = _with("""
SELECT latitude, longitude,
       coalesce(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))), []) AS names,
       CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees, count(*) AS event_count,
       round_even(CAST(coalesce(sum(attendees), 0) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_per_event,
       CAST(median(attendees) AS DOUBLE) AS median_attendees, max(attendees) AS max_attendees,
       min(attendees) AS min_attendees
FROM geo GROUP BY latitude, longitude""", _GEO)

APPROX_DISTINCT_HOSTS_BY_CATEGORY_SQL = _with("""
SELECT category, count(DISTINCT host) AS distinct_hosts FROM enriched WHERE category IS NOT NULL GROUP BY category""")

HOST_NAME_VARIANTS_SQL = _with("""
SELECT host_key, list(host ORDER BY host) AS variants, list(n ORDER BY host) AS variant_counts,
       CAST(sum(n) AS BIGINT) AS event_count
FROM (SELECT lower(trim(host)) AS host_key, host, count(*) AS n FROM enriched WHERE host IS NOT NULL GROUP BY host)
GROUP BY host_key HAVING count(*) >= 2""")

CATEGORY_VARIANTS_SQL = _with("""
SELECT category, count(*) AS event_count,
       CASE lower(trim(category)) WHEN 'business' THEN 'Business' WHEN 'entertainment' THEN 'Entertainment'
            WHEN 'other' THEN 'Other' END AS likely_category
FROM enriched WHERE category IS NOT NULL AND category NOT IN ('Business', 'Entertainment', 'Other')
GROUP BY category""")

# Listing rows and feed monitoring ------------------------------------------------

_CONTENT = "event_key, source_file, scraped_at, event_name, category, starts_at_raw, location_raw, host, attendees"

DUPLICATE_LISTINGS_SQL = f"""
SELECT min(row_id) AS first_row_id, event_key, scraped_at, count(*) AS copies, list(row_id ORDER BY row_id) AS row_ids
FROM listings GROUP BY {_CONTENT} HAVING count(*) >= 2"""

ATTENDANCE_HISTORY_SQL = """
SELECT event_key, row_id, scraped_at, attendees,
       CAST(row_number() OVER w AS INTEGER) AS snapshot_no,
       lag(attendees) OVER w AS prev_attendees,
       attendees - lag(attendees) OVER w AS change
FROM listings WINDOW w AS (PARTITION BY event_key ORDER BY scraped_at, row_id)"""

LATE_LISTINGS_SQL = """
SELECT row_id, event_key, scraped_at, epoch_us(m) - epoch_us(scraped_at) AS lateness_us
FROM (SELECT *, max(scraped_at) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM listings)
WHERE scraped_at < m"""

DROP_VOLUME_SQL = f"""
SELECT source_file, CAST(sum(cp) AS BIGINT) AS row_count, count(DISTINCT event_key) AS event_count,
       CAST(sum(cp) - count(*) AS BIGINT) AS duplicate_rows,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM (SELECT {_CONTENT}, count(*) AS cp FROM listings GROUP BY {_CONTENT})
GROUP BY source_file"""

QUARANTINE_LISTINGS_SQL = f"""
SELECT row_id, 'bad_start' AS reason, event_key, starts_at_raw AS raw_value FROM listings
WHERE starts_at_raw IS NULL OR {_event_date('starts_at_raw')} IS NULL
UNION ALL
SELECT row_id, 'bad_attendees', event_key, CAST(attendees AS VARCHAR) FROM listings
WHERE attendees IS NULL OR attendees < 0
UNION ALL
SELECT row_id, 'bad_category', event_key, category FROM listings
WHERE category IS NULL OR category NOT IN ('Business', 'Entertainment', 'Other')"""

LISTING_QUALITY_REPORT_SQL = _with("""
SELECT 'null_event_name' AS check, count(*) FILTER (WHERE event_name IS NULL) AS row_count FROM enriched_raw UNION ALL
SELECT 'null_category', count(*) FILTER (WHERE category IS NULL) FROM enriched_raw UNION ALL
SELECT 'unpublished_category', count(*) FILTER (WHERE category NOT IN ('Business', 'Entertainment', 'Other')) FROM enriched_raw UNION ALL
SELECT 'null_starts_at', count(*) FILTER (WHERE starts_at_raw IS NULL) FROM enriched_raw UNION ALL
SELECT 'unparsed_starts_at', count(*) FILTER (WHERE starts_at_raw IS NOT NULL AND event_date IS NULL) FROM enriched_raw UNION ALL
SELECT 'no_clock_time', count(*) FILTER (WHERE event_date IS NOT NULL AND starts_at_local IS NULL) FROM enriched_raw UNION ALL
SELECT 'null_location', count(*) FILTER (WHERE location IS NULL) FROM enriched_raw UNION ALL
SELECT 'online_location', count(*) FILTER (WHERE location = 'Online') FROM enriched_raw UNION ALL
SELECT 'unresolved_location', count(*) FILTER (WHERE location IS NOT NULL AND location <> 'Online' AND latitude IS NULL) FROM enriched_raw UNION ALL
SELECT 'null_host', count(*) FILTER (WHERE host IS NULL) FROM enriched_raw UNION ALL
SELECT 'bad_attendees', count(*) FILTER (WHERE attendees IS NULL OR attendees < 0) FROM enriched_raw""")

# Title terms -------------------------------------------------------------------


def _tokens(selection: str, strip: bool) -> str:
    """Token rows (grp, event_key, pos, token, is_stop, next_token, next_is_stop) of ``selection``.

    ``selection`` yields (grp, event_key, title).
    """
    title = f"regexp_replace(title, '{_PUNCT_NO_BACKSLASH}', '', 'g')" if strip else "title"
    toks = (f"list_filter(list_transform(regexp_extract_all({title}, '{_TOKEN.replace(chr(39), chr(39) * 2)}'), "
            f"lambda x: CASE WHEN lower(x) LIKE '%''s' THEN x[1:length(x) - 2] ELSE x END), "
            f"lambda x: NOT regexp_full_match(x, '\\p{{Nd}}+'))")
    return f"""
sel AS ({selection}),
arr AS (SELECT grp, event_key, {toks} AS toks FROM sel WHERE title IS NOT NULL),
pos AS (SELECT grp, event_key, toks, generate_subscripts(toks, 1) AS i FROM arr),
toks AS (
  SELECT p.grp, p.event_key, CAST(p.i - 1 AS INTEGER) AS pos, p.toks[p.i] AS token, s1.word IS NOT NULL AS is_stop,
         p.toks[p.i + 1] AS next_token, s2.word IS NOT NULL AS next_is_stop
  FROM pos p LEFT JOIN stopwords s1 ON s1.word = lower(p.toks[p.i])
             LEFT JOIN stopwords s2 ON s2.word = lower(p.toks[p.i + 1]))"""


_GROUPS = """,
spell AS (SELECT grp, lower(token) AS key, token, count(*) AS c FROM toks WHERE NOT is_stop GROUP BY ALL),
grp_words AS (SELECT grp, key, sum(c) AS n, first(token ORDER BY c DESC, token) AS term FROM spell GROUP BY grp, key),
merged AS (SELECT g.grp, g.key, s.key AS target FROM grp_words g
           JOIN grp_words s ON s.grp = g.grp AND s.key = left(g.key, length(g.key) - 1)
           WHERE g.key LIKE '%s' AND g.key NOT LIKE '%ss'),
targets AS (SELECT g.grp, g.key, g.n, coalesce(m.target, g.key) AS target FROM grp_words g LEFT JOIN merged m USING (grp, key)),
word_freq AS (SELECT t.grp, t.target, k.term, CAST(sum(t.n) AS BIGINT) AS frequency FROM targets t
              JOIN grp_words k ON k.grp = t.grp AND k.key = t.target GROUP BY t.grp, t.target, k.term)"""

_LLR = "({k} * ln(greatest({p}, 1e-10)) + ({n} - {k}) * ln(greatest(1 - {p}, 1e-10)))"


def _score() -> str:
    k, a, b, n = "CAST(c12 AS DOUBLE)", "CAST(c1 AS DOUBLE)", "CAST(c2 AS DOUBLE)", "CAST(nw AS DOUBLE)"
    l1 = _LLR.format(k=k, n=a, p=f"{b} / {n}")
    l2 = _LLR.format(k=f"({b} - {k})", n=f"({n} - {a})", p=f"{b} / {n}")
    l3 = _LLR.format(k=k, n=a, p=f"{k} / {a}")
    l4 = _LLR.format(k=f"({b} - {k})", n=f"({n} - {a})", p=f"({b} - {k}) / ({n} - {a})")
    return f"CASE WHEN nw <= c1 OR nw <= c2 THEN 0.0 ELSE -2 * ({l1} + {l2} - {l3} - {l4}) END"


_COLL = f""",
wcount AS (SELECT grp, lower(token) AS w, count(*) AS c FROM toks WHERE NOT is_stop GROUP BY ALL),
wtotal AS (SELECT grp, count(*) AS nw FROM toks WHERE NOT is_stop GROUP BY grp),
pairs AS (SELECT grp, lower(token) AS w1, lower(next_token) AS w2, count(*) AS c12 FROM toks
          WHERE NOT is_stop AND next_token IS NOT NULL AND NOT next_is_stop GROUP BY ALL),
scored AS (SELECT p.grp, p.w1, p.w2, p.c12, a.c AS c1, b.c AS c2, t.nw FROM pairs p
           JOIN wcount a ON a.grp = p.grp AND a.w = p.w1 JOIN wcount b ON b.grp = p.grp AND b.w = p.w2
           JOIN wtotal t ON t.grp = p.grp),
colloc AS (SELECT grp, w1, w2, w1 || ' ' || w2 AS term, c12 AS frequency, score
           FROM (SELECT *, {_score()} AS score FROM scored) WHERE score > 30)"""

_TERMS = _GROUPS + _COLL + """,
spent AS (SELECT t.grp, t.target, sum(u.frequency) AS sp
          FROM (SELECT grp, w1 AS key, frequency FROM colloc UNION ALL SELECT grp, w2, frequency FROM colloc) u
          JOIN targets t ON t.grp = u.grp AND t.key = u.key GROUP BY t.grp, t.target),
all_terms AS (
  SELECT w.grp, w.term, CAST(w.frequency - coalesce(s.sp, 0) AS BIGINT) AS frequency
  FROM word_freq w LEFT JOIN spent s ON s.grp = w.grp AND s.target = w.target
  WHERE w.frequency - coalesce(s.sp, 0) > 0
  UNION ALL SELECT grp, term, CAST(frequency AS BIGINT) FROM colloc),
top_terms AS (
  SELECT grp, term, frequency, CAST(frequency AS DOUBLE) / max(frequency) OVER (PARTITION BY grp) AS weight
  FROM (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY frequency DESC, term) AS rk FROM all_terms)
  WHERE rk <= 200)"""


def _terms_sql(selection: str, strip: bool, by_mode: bool) -> str:
    cols = "grp AS mode, term, frequency, weight" if by_mode else "term, frequency, weight"
    return _with(f"SELECT {cols} FROM top_terms", ENRICHED + "," + _tokens(selection, strip) + _TERMS)


_ALL_TITLES = "SELECT 0 AS grp, event_key, event_name AS title FROM enriched"

TOKENIZE_TITLES_SQL = _with("SELECT event_key, pos, token, is_stop FROM toks", ENRICHED + "," + _tokens(_ALL_TITLES, False))

TERM_FREQUENCIES_SQL = _with("""
SELECT term, frequency, CAST(frequency AS DOUBLE) / max(frequency) OVER () AS weight
FROM (SELECT term, frequency FROM word_freq ORDER BY frequency DESC, term LIMIT 200)""",
                             ENRICHED + "," + _tokens(_ALL_TITLES, False) + _GROUPS)

TITLE_COLLOCATIONS_SQL = _with("SELECT term, CAST(frequency AS BIGINT) AS frequency, score FROM colloc",
                               ENRICHED + "," + _tokens(_ALL_TITLES, False) + _GROUPS + _COLL)

TITLE_TERMS_ALL_SQL = _terms_sql(_ALL_TITLES, True, False)
TITLE_TERMS_OTHER_TOPIC_SQL = _terms_sql(
    "SELECT 0 AS grp, event_key, event_name AS title FROM enriched WHERE topic = 'Other'", False, False)
TITLE_TERMS_BY_MODE_SQL = _terms_sql("SELECT mode AS grp, event_key, event_name AS title FROM enriched", True, True)
TITLE_TERMS_TOP_EVENTS_SQL = _terms_sql("""
SELECT mode AS grp, event_key, event_name AS title FROM (
  SELECT *, row_number() OVER (PARTITION BY mode ORDER BY attendees DESC NULLS LAST, row_id) AS rk
  FROM (SELECT CASE WHEN contains(location, 'Online') THEN 'Online' ELSE 'In-Person' END AS mode, event_key,
               row_id, event_name, attendees FROM enriched)) WHERE rk <= 10""", True, True)

APPROX_TOP_TERMS_SQL = _with("""
SELECT lower(token) AS word, count(*) AS frequency FROM toks WHERE NOT is_stop
GROUP BY 1 ORDER BY frequency DESC, word LIMIT 200""", ENRICHED + "," + _tokens(_ALL_TITLES, False))

# Every cached query against every open address, by padded word sequences.
_WORDS = "' ' || array_to_string(regexp_extract_all({x}, '[\\p{{L}}\\p{{N}}]+').list_transform(lambda w: lower(w)), ' ') || ' '"

MATCH_UNRESOLVED_LOCATIONS_SQL = _with(f"""
SELECT location, event_count, query, latitude, longitude FROM (
  SELECT u.location, u.event_count, q.query, q.latitude, q.longitude,
         row_number() OVER (PARTITION BY u.location ORDER BY length(q.words) - length(replace(q.words, ' ', '')) DESC NULLS LAST, q.query) AS place
  FROM (SELECT *, {_WORDS.format(x='location')} AS words FROM ({UNRESOLVED_LOCATIONS_SQL.partition('SELECT location, count(*)')[1]}{UNRESOLVED_LOCATIONS_SQL.partition('SELECT location, count(*)')[2]})) u
  LEFT JOIN (SELECT *, {_WORDS.format(x='query')} AS words FROM best_geo) q ON q.words <> '  ' AND contains(u.words, q.words))
WHERE place = 1""")

WITHDRAW_DROPS_SQL = _with("SELECT * FROM current_listings", CURRENT.replace(
    "FROM listings", "FROM listings WHERE source_file <> (SELECT source_file FROM listings GROUP BY ALL ORDER BY count(*) DESC, source_file LIMIT 1)"))

EXPORT_DASHBOARD_CSV_SQL = _with("""
SELECT row_id, event_name, category, starts_at_raw, coalesce(location, 'Unknown Location') AS location, attendees, host, latitude, longitude
FROM enriched_raw""")

LISTING_VERSIONS_SQL = """
WITH moments AS (
  SELECT *, struct_pack(event_name, category, starts_at_raw, location_raw, host, attendees) AS own FROM listings
  QUALIFY row_number() OVER (PARTITION BY event_key, scraped_at ORDER BY row_id DESC) = 1),
begins AS (
  SELECT * FROM moments
  QUALIFY lag(own) OVER (PARTITION BY event_key ORDER BY scraped_at) IS DISTINCT FROM own)
SELECT event_key, CAST(row_number() OVER w AS INTEGER) AS version_no, scraped_at AS valid_from, lead(scraped_at) OVER w AS valid_to,
       event_name, category, starts_at_raw, location_raw, host, attendees
FROM begins WINDOW w AS (PARTITION BY event_key ORDER BY scraped_at)"""

MAP_TILES_SQL = _with("""
, placed AS (
  SELECT z AS zoom, CAST(floor((longitude + 180) / 360 * pow(2, z)) AS INTEGER) AS x,
         CAST(floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * pow(2, z)) AS INTEGER) AS y, attendees, latitude, longitude,
         CASE category WHEN 'Business' THEN 'blue' WHEN 'Entertainment' THEN 'red' WHEN 'Other' THEN 'orange' ELSE 'gray' END AS color
  FROM enriched, (SELECT unnest(range(19))::INTEGER AS z)
  WHERE latitude BETWEEN -85.05 AND 85.05 AND longitude >= -180 AND longitude < 180),
colors AS (
  SELECT zoom, x, y, color FROM placed GROUP BY zoom, x, y, color
  QUALIFY row_number() OVER (PARTITION BY zoom, x, y ORDER BY count(*) DESC, color) = 1)
SELECT zoom, x, y, count(*) AS event_count, CAST(coalesce(sum(attendees), 0) AS BIGINT) AS attendees,
       avg(latitude) AS latitude, avg(longitude) AS longitude, any_value(colors.color) AS color
FROM placed JOIN colors USING (zoom, x, y) GROUP BY zoom, x, y""")

KPI_HISTORY_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(scraped_at AT TIME ZONE 'UTC')::DATE, max(scraped_at AT TIME ZONE 'UTC')::DATE, INTERVAL 1 DAY)) AS DATE) AS as_of_date
  FROM listings),
daily AS (
  SELECT event_key, (scraped_at AT TIME ZONE 'UTC')::DATE AS day, coalesce(arg_max(coalesce(attendees, 0), (scraped_at, row_id)), 0) AS attendees
  FROM listings GROUP BY ALL),
held AS (SELECT *, lead(day) OVER (PARTITION BY event_key ORDER BY day) AS until FROM daily)
SELECT as_of_date, count(*) AS total_events, CAST(sum(attendees) AS BIGINT) AS total_attendees
FROM days JOIN held ON day <= as_of_date AND (until IS NULL OR until > as_of_date) GROUP BY as_of_date"""

ATTENDANCE_BUILDUP_SQL = f"""
WITH counted AS (SELECT event_key, row_id, scraped_at, attendees FROM listings WHERE attendees IS NOT NULL),
latest AS (
  SELECT event_key, arg_max(struct_pack(category := category, raw := starts_at_raw), (scraped_at, row_id)) AS l FROM listings GROUP BY event_key),
begun AS (SELECT event_key, l.category AS category, epoch_us({_instant('l.raw')}) AS starts FROM latest),
finals AS (
  SELECT event_key, arg_max(attendees, (scraped_at, row_id)) AS final, epoch_us(min(scraped_at)) AS seen
  FROM counted GROUP BY event_key HAVING min(scraped_at) < max(scraped_at)),
days AS (
  SELECT event_key, category, starts, final, unnest(generate_series(0, (starts - seen) // 86400000000)) AS days_before
  FROM begun JOIN finals USING (event_key) WHERE category IS NOT NULL AND starts >= seen),
known AS (
  SELECT event_key, category, days_before, final, arg_max(attendees, (scraped_at, row_id)) AS attendees
  FROM days JOIN counted USING (event_key) WHERE epoch_us(scraped_at) <= starts - days_before * 86400000000 GROUP BY ALL)
SELECT category, CAST(days_before AS INTEGER) AS days_before, count(*) AS event_count, CAST(sum(attendees) AS BIGINT) AS attendees,
  CAST(sum(final) AS BIGINT) AS final_attendees, sum(attendees) / nullif(sum(final), 0) AS share
FROM known GROUP BY ALL"""

HOST_RETENTION_SQL = _with("""
, active AS (SELECT DISTINCT host, event_month FROM enriched WHERE host IS NOT NULL AND event_month IS NOT NULL),
cohorts AS (SELECT host, min(event_month) AS cohort_month FROM active GROUP BY host),
grid AS (
  SELECT cohort_month, count(*) AS cohort_hosts, unnest(range(date_diff('month', cohort_month, (SELECT max(event_month) FROM active)) + 1)) AS months_since
  FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, any_value(cohort_hosts) AS cohort_hosts, count(a.host) AS active_hosts,
       count(a.host) / any_value(cohort_hosts) AS retention
FROM grid JOIN cohorts c USING (cohort_month)
LEFT JOIN active a ON a.host = c.host AND date_diff('month', cohort_month, a.event_month) = months_since
GROUP BY cohort_month, months_since""")

COMPETING_EVENTS_SQL = _with("""
, placed AS (
  SELECT event_key, event_date, topic, host, attendees, radians(latitude) AS lat, radians(longitude) AS lon FROM enriched
  WHERE event_date IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT a.event_key, count(b.event_key) AS competitors, CAST(coalesce(sum(b.attendees), 0) AS BIGINT) AS rival_attendees,
       first(b.event_key ORDER BY b.attendees DESC NULLS LAST, b.event_key) AS top_rival
FROM placed a LEFT JOIN placed b ON a.event_date = b.event_date AND a.topic = b.topic AND a.event_key <> b.event_key
  AND (a.host <> b.host OR a.host IS NULL OR b.host IS NULL)
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 2
GROUP BY a.event_key""")
