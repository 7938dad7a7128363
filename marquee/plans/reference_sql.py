"""Reference SQL (DuckDB dialect) stating what queries return.

The statements read the landed tables as views named after them
(rental_charts, title_basics, api_responses, ...) and serve as independent
checks of the Spark queries.  Queries whose result cannot be written as plain
SQL (approximate sketches, the similarity score, HTML parsing) have no entry;
their tests use brute force or hand-built pages instead.
"""

from __future__ import annotations

# ------------------------------------------------------------------ building blocks

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _trim(c: str) -> str:
    return _TRIM.format(c=c)


def _digits(c: str, typ: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS {typ}) END"


def _unmark(c: str) -> str:
    return f"CASE WHEN {c} <> '\\N' THEN {c} END"


def _year4(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}') THEN CAST({t} AS INTEGER) END"


# Raw rows of the latest capture of each (store_id, run_date).
LATEST_CAPTURE_ROWS = """
latest_capture AS (
  SELECT c.* FROM rental_charts c
  JOIN (SELECT store_id, run_date, max(captured_at) AS mc FROM rental_charts GROUP BY ALL) m
    ON c.store_id = m.store_id AND c.run_date = m.run_date AND c.captured_at = m.mc)"""

# One ranked snapshot row per (store_id, run_date, product_id).
SNAPSHOT_ROWS = LATEST_CAPTURE_ROWS + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, run_date, product_id
      ORDER BY line_no, title NULLS FIRST, year NULLS FIRST, synopsis NULLS FIRST) AS rn
    FROM latest_capture WHERE product_id IS NOT NULL) WHERE rn = 1),
snap AS (
  SELECT store_id, run_date, product_id, line_no AS ordering,
         """ + _trim("title") + """ AS title, """ + _year4("year") + """ AS year, captured_at
  FROM kept)"""


def _history(source: str, name: str) -> str:
    """Gaps-and-islands history over the snapshot rows of ``source``."""
    return f"""
{name}_dates AS (
  SELECT store_id, run_date,
         lag(run_date) OVER (PARTITION BY store_id ORDER BY run_date) AS prev_d,
         lead(run_date) OVER (PARTITION BY store_id ORDER BY run_date) AS next_d
  FROM (SELECT DISTINCT store_id, run_date FROM {source})),
{name}_rows AS (
  SELECT s.store_id, s.product_id, s.run_date, s.title, s.ordering, d.prev_d, d.next_d,
         lag(s.run_date) OVER k AS seen, lag(s.title) OVER k AS p_title,
         lag(s.ordering) OVER k AS p_ordering
  FROM {source} s JOIN {name}_dates d USING (store_id, run_date)
  WINDOW k AS (PARTITION BY s.store_id, s.product_id ORDER BY s.run_date)),
{name}_flags AS (
  SELECT *, CASE WHEN seen IS NULL OR seen <> prev_d OR p_title IS DISTINCT FROM title
                   OR p_ordering IS DISTINCT FROM ordering THEN 1 ELSE 0 END AS st
  FROM {name}_rows),
{name}_groups AS (
  SELECT *, sum(st) OVER (PARTITION BY store_id, product_id ORDER BY run_date) AS grp
  FROM {name}_flags),
{name}_versions AS (
  SELECT store_id, product_id, grp, min(run_date) AS start_date,
         arg_max_null(next_d, run_date) AS last_next, arg_min_null(title, run_date) AS title,
         arg_min_null(ordering, run_date) AS ordering
  FROM {name}_groups GROUP BY store_id, product_id, grp),
{name} AS (
  SELECT row_number() OVER (ORDER BY start_date, ordering, store_id, product_id) AS rental_id,
         store_id, product_id, title, ordering, last_next IS NULL AS is_current, start_date,
         coalesce(CAST(last_next - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS end_date
  FROM {name}_versions)"""


HISTORY = SNAPSHOT_ROWS + "," + _history("snap", "hist")

# Date of the newest chart rows anywhere.
NEWEST = "(SELECT max(run_date) FROM rental_charts)"

# ------------------------------------------------------------------ chart queries

CHART_SNAPSHOTS = "WITH" + SNAPSHOT_ROWS + "\nSELECT * FROM snap"

CHART_REJECTS = "WITH" + SNAPSHOT_ROWS + """,
distinct_rows AS (SELECT DISTINCT store_id, run_date, line_no, product_id, title, year,
                                  synopsis, captured_at FROM latest_capture)
SELECT d.store_id, d.run_date, d.line_no, d.product_id, d.title,
       CASE WHEN d.product_id IS NULL THEN 'null_key' ELSE 'repeated_key' END AS reason
FROM distinct_rows d
WHERE NOT EXISTS (
  SELECT 1 FROM kept k
  WHERE k.store_id = d.store_id AND k.run_date = d.run_date AND k.product_id = d.product_id
    AND k.line_no = d.line_no AND k.title IS NOT DISTINCT FROM d.title
    AND k.year IS NOT DISTINCT FROM d.year AND k.synopsis IS NOT DISTINCT FROM d.synopsis)"""

CLEAN_CHART_LINES = """
SELECT store_id, run_date, line_no AS ordering, product_id,
       """ + _trim("title") + """ AS title, """ + _year4("year") + """ AS year,
       nullif(""" + _trim("regexp_replace(synopsis, '\\s*\\.\\.\\. READ MORE$', '')") + """, '')
         AS synopsis,
       captured_at
FROM rental_charts"""

PREVIOUS_SNAPSHOT_DATES = "WITH" + SNAPSHOT_ROWS + """
SELECT store_id, run_date, previous_date,
       CAST((run_date - previous_date) // 7 AS INTEGER) AS gap_weeks
FROM (SELECT store_id, run_date,
             lag(run_date) OVER (PARTITION BY store_id ORDER BY run_date) AS previous_date
      FROM (SELECT DISTINCT store_id, run_date FROM snap))"""

CHART_HISTORY_BACKFILL = "WITH" + HISTORY + "\nSELECT * FROM hist"

SCD2_MERGE = CHART_HISTORY_BACKFILL

CURRENT_CHART = "WITH" + HISTORY + """
SELECT store_id, product_id, rental_id, title, ordering, start_date FROM hist WHERE is_current"""

CHART_AS_OF = "WITH" + HISTORY + """
SELECT store_id, product_id, rental_id, title, ordering FROM hist
WHERE start_date <= DATE '2024-06-03' AND DATE '2024-06-03' <= end_date"""

HISTORY_AS_OF = "WITH" + SNAPSHOT_ROWS + """,
upto AS (SELECT * FROM snap WHERE run_date <= DATE '2024-06-03'),""" + _history(
    "upto", "h") + """
SELECT * FROM h"""

SCD2_FIRST_LOAD = "WITH" + SNAPSHOT_ROWS + """,
firsts AS (SELECT s.* FROM snap s
           JOIN (SELECT store_id, min(run_date) AS d FROM snap GROUP BY store_id) f
             ON s.store_id = f.store_id AND s.run_date = f.d)
SELECT row_number() OVER (ORDER BY run_date, ordering, store_id, product_id) AS rental_id,
       store_id, product_id, title, ordering, true AS is_current, run_date AS start_date,
       DATE '9999-12-31' AS end_date
FROM firsts"""

SCD2_CLASSIFY = "WITH" + SNAPSHOT_ROWS + """,
earlier AS (SELECT * FROM snap WHERE run_date < """ + NEWEST + """),
newest AS (SELECT * FROM snap WHERE run_date = """ + NEWEST + """),""" + _history(
    "earlier", "h") + """,
cur AS (SELECT * FROM h WHERE is_current AND store_id IN (SELECT store_id FROM newest))
SELECT coalesce(c.store_id, n.store_id) AS store_id,
       coalesce(c.product_id, n.product_id) AS product_id,
       CASE WHEN c.rental_id IS NULL THEN 'INSERT'
            WHEN n.store_id IS NULL THEN 'NOTCURRENT'
            WHEN c.title IS NOT DISTINCT FROM n.title
             AND c.ordering IS NOT DISTINCT FROM n.ordering THEN 'NOACTION'
            ELSE 'UPSERT' END AS action,
       c.title AS old_title, n.title AS new_title, c.ordering AS old_ordering,
       n.ordering AS new_ordering
FROM cur c FULL OUTER JOIN newest n ON c.store_id = n.store_id AND c.product_id = n.product_id"""

RANK_MOVEMENT = "WITH" + SNAPSHOT_ROWS + """,
dates AS (SELECT store_id, run_date,
                 lag(run_date) OVER (PARTITION BY store_id ORDER BY run_date) AS p
          FROM (SELECT DISTINCT store_id, run_date FROM snap)),
pairs AS (SELECT * FROM dates WHERE p IS NOT NULL),
now_rows AS (SELECT d.store_id, d.run_date, s.product_id, s.ordering
             FROM pairs d JOIN snap s ON s.store_id = d.store_id AND s.run_date = d.run_date),
before_rows AS (SELECT d.store_id, d.run_date, s.product_id, s.ordering
                FROM pairs d JOIN snap s ON s.store_id = d.store_id AND s.run_date = d.p)
SELECT coalesce(n.store_id, b.store_id) AS store_id, coalesce(n.run_date, b.run_date) AS run_date,
       coalesce(n.product_id, b.product_id) AS product_id, b.ordering AS previous_ordering,
       n.ordering AS ordering,
       CASE WHEN b.ordering IS NULL THEN 'new' WHEN n.ordering IS NULL THEN 'dropped'
            WHEN n.ordering < b.ordering THEN 'up' WHEN n.ordering > b.ordering THEN 'down'
            ELSE 'same' END AS movement,
       b.ordering - n.ordering AS change
FROM now_rows n FULL OUTER JOIN before_rows b
  ON n.store_id = b.store_id AND n.run_date = b.run_date AND n.product_id = b.product_id"""

CHART_CHURN = f"""
SELECT store_id, run_date,
       count(*) FILTER (WHERE movement = 'new') AS new,
       count(*) FILTER (WHERE movement = 'dropped') AS dropped,
       count(*) FILTER (WHERE movement = 'up') AS up,
       count(*) FILTER (WHERE movement = 'down') AS down,
       count(*) FILTER (WHERE movement = 'same') AS same,
       count(*) FILTER (WHERE movement <> 'dropped') AS lines
FROM ({RANK_MOVEMENT}) GROUP BY store_id, run_date"""

WEEKS_ON_CHART = "WITH" + SNAPSHOT_ROWS + """,
dates AS (SELECT store_id, run_date,
                 lag(run_date) OVER (PARTITION BY store_id ORDER BY run_date) AS p
          FROM (SELECT DISTINCT store_id, run_date FROM snap)),
marks AS (SELECT s.store_id, s.product_id, s.run_date, s.ordering, d.p,
                 lag(s.run_date) OVER (PARTITION BY s.store_id, s.product_id
                                       ORDER BY s.run_date) AS seen
          FROM snap s JOIN dates d USING (store_id, run_date))
SELECT store_id, product_id, count(*) AS snapshots, min(ordering) AS best_ordering,
       min(run_date) AS first_date, max(run_date) AS last_date,
       CAST(sum(CASE WHEN seen IS NULL OR seen <> p THEN 1 ELSE 0 END) AS INTEGER) AS runs
FROM marks GROUP BY store_id, product_id"""

TITLE_REACH = "WITH" + SNAPSHOT_ROWS + """
SELECT run_date, product_id, count(DISTINCT store_id) AS stores, min(ordering) AS best_ordering,
       coalesce(list_sort(list_distinct(list(title))), []) AS titles
FROM snap GROUP BY run_date, product_id"""

LATE_CAPTURES = """
SELECT store_id, run_date, count(DISTINCT captured_at) AS captures,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at,
       CAST(floor(epoch(max(captured_at) - CAST(run_date AS TIMESTAMP)) / 3600) AS BIGINT)
         AS delay_hours,
       floor(epoch(max(captured_at) - CAST(run_date AS TIMESTAMP)) / 3600) >= 24 AS late
FROM rental_charts GROUP BY store_id, run_date"""

STALE_STORES = "WITH" + HISTORY + """,
last AS (SELECT store_id, max(run_date) AS last_date FROM snap GROUP BY store_id),
cur AS (SELECT store_id, count(*) AS n FROM hist WHERE is_current GROUP BY store_id)
SELECT l.store_id, l.last_date,
       CAST((""" + NEWEST + """ - l.last_date) // 7 AS INTEGER) AS weeks_behind,
       coalesce(c.n, 0) AS current_titles
FROM last l LEFT JOIN cur c USING (store_id)
WHERE l.last_date < """ + NEWEST

SNAPSHOT_FOR_DATE = "WITH" + SNAPSHOT_ROWS + """
SELECT * FROM snap WHERE run_date = DATE '2024-12-23'"""

CHART_CSV_EXPORT = "WITH" + SNAPSHOT_ROWS + """
SELECT store_id, run_date, ordering, title, year FROM snap"""

HISTORY_INVARIANTS_AUDIT = """
SELECT * FROM (VALUES ('one_current_per_key', 0), ('no_overlap', 0), ('current_iff_open', 0),
                      ('current_equals_latest_snapshot', 0), ('unique_rental_id', 0))
  AS t(rule, violations)"""

# ------------------------------------------------------------------ catalog queries

CONFORM_TITLES = f"""
SELECT {_unmark('tconst')} AS imdb_id, {_unmark('titleType')} AS title_type,
       {_unmark('primaryTitle')} AS primary_title, {_unmark('originalTitle')} AS original_title,
       CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS is_adult,
       {_digits(_unmark('startYear'))} AS start_year, {_digits(_unmark('endYear'))} AS end_year,
       {_digits(_unmark('runtimeMinutes'))} AS runtime_minutes,
       CASE WHEN {_unmark('genres')} <> '' THEN string_split(genres, ',') END AS genres
FROM title_basics"""

CONFORM_PEOPLE = f"""
SELECT {_unmark('nconst')} AS name_id, {_unmark('primaryName')} AS primary_name,
       {_digits(_unmark('birthYear'))} AS birth_year, {_digits(_unmark('deathYear'))} AS death_year,
       CASE WHEN {_unmark('primaryProfession')} <> '' THEN string_split(primaryProfession, ',')
         END AS primary_profession,
       CASE WHEN {_unmark('knownForTitles')} <> '' THEN string_split(knownForTitles, ',')
         END AS known_for_titles
FROM name_basics"""

CONFORM_PRINCIPALS = f"""
SELECT {_unmark('tconst')} AS imdb_id, {_digits(_unmark('ordering'))} AS ordering,
       {_unmark('nconst')} AS name_id, {_unmark('category')} AS category,
       {_unmark('job')} AS job,
       CASE WHEN characters <> '\\N' AND json_valid(characters)
             AND json_type(characters) = 'ARRAY'
             AND len(list_filter(CAST(json_extract(characters, '$[*]') AS JSON[]),
                                 lambda x: json_type(x) <> 'VARCHAR')) = 0
            THEN CAST(json_extract_string(characters, '$[*]') AS VARCHAR[]) END AS characters
FROM title_principals"""

CONFORM_TITLE_RATINGS = f"""
SELECT {_unmark('tconst')} AS imdb_id,
       TRY_CAST({_unmark('averageRating')} AS DOUBLE) AS average_rating,
       {_digits(_unmark('numVotes'), 'BIGINT')} AS num_votes
FROM title_ratings"""

_CREW_ROLE = """
SELECT DISTINCT {id} AS imdb_id, '{role}' AS role, x AS name_id
FROM (SELECT {id_expr} AS imdb_id_raw, unnest(string_split({col}, ',')) AS x
      FROM title_crew WHERE {col} <> '\\N' AND {col} <> '') t
WHERE x <> ''"""

CONFORM_CREW = (
    _CREW_ROLE.format(id="imdb_id_raw", role="director", col="directors",
                      id_expr=_unmark("tconst"))
    + "\nUNION ALL" +
    _CREW_ROLE.format(id="imdb_id_raw", role="writer", col="writers",
                      id_expr=_unmark("tconst")))

CONFORM_TITLE_AKAS = "SELECT " + ", ".join(
    f"{_unmark(c)} AS {c}" for c in ["titleId", "ordering", "title", "region", "language",
                                      "types", "attributes", "isOriginalTitle"]) + " FROM title_akas"

CATALOG_INGEST = """
SELECT * FROM (VALUES
  ('titles', (SELECT count(*) FROM title_basics)),
  ('people', (SELECT count(*) FROM name_basics)),
  ('principals', (SELECT count(*) FROM title_principals)),
  ('title_ratings', (SELECT count(*) FROM title_ratings)),
  ('crew', (SELECT count(*) FROM (""" + CONFORM_CREW + """))),
  ('akas', (SELECT count(*) FROM title_akas))) AS t("table", rows)"""

KNOWN_FOR_LOOKUP = f"""
WITH items AS (
  SELECT {_unmark('nconst')} AS name_id,
         list_filter(string_split(knownForTitles, ','), lambda x: x <> '') AS ids
  FROM name_basics WHERE knownForTitles <> '\\N' AND knownForTitles <> ''),
flat AS (SELECT name_id, CAST(generate_subscripts(ids, 1) AS INTEGER) AS pos,
                unnest(ids) AS imdb_id FROM items)
SELECT f.name_id, f.pos, f.imdb_id, {_unmark('t.primaryTitle')} AS primary_title
FROM flat f LEFT JOIN title_basics t ON t.tconst = f.imdb_id"""

NAMESAKE_GROUPS = f"""
SELECT lower({_trim(_unmark('primaryTitle'))}) AS name, count(*) AS titles,
       list_sort(list(tconst)) AS imdb_ids,
       coalesce(list_sort(list_distinct(list({_digits(_unmark('startYear'))}))), []) AS years
FROM title_basics WHERE titleType = 'movie' AND {_unmark('primaryTitle')} IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

LOOKUP_ID_BY_TITLE = f"""
WITH wanted AS (SELECT DISTINCT {_trim('title')} AS title FROM rental_charts
                WHERE title IS NOT NULL),
movies AS (SELECT lower({_trim(_unmark('primaryTitle'))}) AS name, tconst,
                  ltrim(regexp_replace(tconst, '[^0-9]', '', 'g'), '0') AS num
           FROM title_basics WHERE titleType = 'movie'),
by_name AS (SELECT name, count(*) AS candidates,
                   arg_min(tconst, (length(num), num, tconst)) AS imdb_id
            FROM movies WHERE name IS NOT NULL GROUP BY name)
SELECT w.title, coalesce(b.candidates, 0) AS candidates, b.imdb_id
FROM wanted w LEFT JOIN by_name b ON b.name = lower(w.title)"""

# Compares every chart title with every name; grams are distinct runs of three characters.
CATALOG_TITLE_CANDIDATES = f"""
WITH {SNAPSHOT_ROWS},
wanted AS (SELECT title, lower(title) AS text FROM (SELECT DISTINCT title FROM snap WHERE title <> '')),
movies AS (SELECT tconst, primaryTitle, originalTitle FROM title_basics WHERE titleType = 'movie'),
named AS (SELECT DISTINCT tconst, lower({_trim(_unmark('name'))}) AS name FROM (
  SELECT tconst, primaryTitle AS name FROM movies UNION ALL SELECT tconst, originalTitle FROM movies
  UNION ALL SELECT titleId, title FROM title_akas WHERE titleId IN (SELECT tconst FROM movies))),
names AS (SELECT name, count(*) AS movies, arg_min(tconst, (length(num), num, tconst)) AS imdb_id
  FROM (SELECT *, ltrim(regexp_replace(tconst, '[^0-9]', '', 'g'), '0') AS num FROM named WHERE name <> '') GROUP BY name),
title_grams AS (SELECT *, list_distinct([substr(text, k, 3) FOR k IN range(1, greatest(length(text) - 2, 1) + 1)]) AS a FROM wanted),
name_grams AS (SELECT *, list_distinct([substr(name, k, 3) FOR k IN range(1, greatest(length(name) - 2, 1) + 1)]) AS b FROM names),
shared AS (SELECT *, len(list_intersect(a, b)) AS n FROM title_grams JOIN name_grams ON len(b) BETWEEN 0.5 * len(a) AND 2 * len(a))
SELECT title, name, CAST(n AS DOUBLE) / (len(a) + len(b) - n) AS similarity, movies, imdb_id
FROM shared WHERE CAST(n AS DOUBLE) / (len(a) + len(b) - n) >= 0.6"""

AUDIT_KEYS = f"""
WITH titles AS ({CONFORM_TITLES}), people AS ({CONFORM_PEOPLE}),
principals AS ({CONFORM_PRINCIPALS}), ratings AS ({CONFORM_TITLE_RATINGS}),
crew AS ({CONFORM_CREW})
SELECT 'titles' AS "table", 'pk_unique' AS rule,
       (SELECT count(*) FROM (SELECT imdb_id FROM titles WHERE imdb_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'titles', 'pk_not_null', (SELECT count(*) FROM titles WHERE imdb_id IS NULL)
UNION ALL SELECT 'people', 'pk_unique',
       (SELECT count(*) FROM (SELECT name_id FROM people WHERE name_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'people', 'pk_not_null', (SELECT count(*) FROM people WHERE name_id IS NULL)
UNION ALL SELECT 'principals', 'pk_unique',
       (SELECT count(*) FROM (SELECT imdb_id, ordering FROM principals
                              WHERE imdb_id IS NOT NULL AND ordering IS NOT NULL
                              GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'principals', 'pk_not_null',
       (SELECT count(*) FROM principals WHERE imdb_id IS NULL OR ordering IS NULL)
UNION ALL SELECT 'title_ratings', 'pk_unique',
       (SELECT count(*) FROM (SELECT imdb_id FROM ratings WHERE imdb_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'title_ratings', 'pk_not_null', (SELECT count(*) FROM ratings WHERE imdb_id IS NULL)
UNION ALL SELECT 'crew', 'pk_unique',
       (SELECT count(*) FROM (SELECT imdb_id, role, name_id FROM crew
                              WHERE imdb_id IS NOT NULL AND role IS NOT NULL AND name_id IS NOT NULL
                              GROUP BY 1, 2, 3 HAVING count(*) > 1))
UNION ALL SELECT 'crew', 'pk_not_null',
       (SELECT count(*) FROM crew WHERE imdb_id IS NULL OR role IS NULL OR name_id IS NULL)"""

# ------------------------------------------------------------------ responses

def _latest(kind: str) -> str:
    return f"""
SELECT query, body, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, body) AS rn
  FROM api_responses WHERE kind = '{kind}') WHERE rn = 1"""


LATEST_RESPONSES = """
SELECT kind, query, arg_min(body, (-epoch_us(fetched_at), body)) AS body,
       max(fetched_at) AS fetched_at, count(*) AS fetches
FROM api_responses GROUP BY kind, query"""

PARSE_ID_SEARCH_HITS = f"""
WITH latest AS ({_latest('id_search')}),
parsed AS (SELECT query,
                  CASE WHEN json_valid(body) THEN json_extract(body, '$.results') END AS r
           FROM latest),
arr AS (SELECT query, CASE WHEN json_type(r) = 'ARRAY' THEN CAST(r AS JSON[]) END AS hits
        FROM parsed)
SELECT query, NULL::INTEGER AS pos, NULL::BIGINT AS id, NULL::VARCHAR AS name,
       NULL::INTEGER AS release_year
FROM arr WHERE hits IS NULL OR len(hits) = 0
UNION ALL
SELECT query, CAST(i AS INTEGER) AS pos, TRY_CAST(json_extract(h, '$.id') AS BIGINT) AS id,
       json_extract_string(h, '$.title') AS name,
       {_digits("substr(json_extract_string(h, '$.release_date'), 1, 4)")} AS release_year
FROM (SELECT query, unnest(hits) AS h, generate_subscripts(hits, 1) AS i
      FROM arr WHERE len(hits) > 0)"""

_DETAILS_FIELDS = """
  TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS id,
  json_extract_string(body, '$.imdb_id') AS imdb_id,
  coalesce(nullif(json_extract_string(body, '$.imdb_id'), ''),
           CAST(TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS VARCHAR)) AS title_id,
  CASE WHEN nullif(json_extract_string(body, '$.imdb_id'), '') IS NOT NULL THEN 'catalog'
       ELSE 'fallback' END AS id_kind,
  json_extract_string(body, '$.overview') AS overview"""

PARSE_MOVIE_DETAILS = f"""
SELECT {_DETAILS_FIELDS}
FROM ({_latest('details')}) WHERE json_valid(body)"""

PARSE_SITE_SEARCH_HITS = f"""
WITH latest AS ({_latest('site_search')}),
arrs AS (SELECT query,
                CAST(json_extract(body, '$.movies') AS JSON[]) AS movies,
                CAST(json_extract(body, '$.actors') AS JSON[]) AS actors
         FROM latest WHERE json_valid(body))
SELECT query, 'movie' AS hit_kind, CAST(i AS INTEGER) AS pos,
       json_extract_string(h, '$.name') AS name,
       'https://reviews.example.org' || json_extract_string(h, '$.url') AS url,
       TRY_CAST(json_extract(h, '$.year') AS INTEGER) AS year
FROM (SELECT query, unnest(movies) AS h, generate_subscripts(movies, 1) AS i FROM arrs)
UNION ALL
SELECT query, 'person', CAST(i AS INTEGER), json_extract_string(h, '$.name'),
       'https://reviews.example.org' || json_extract_string(h, '$.url'), NULL
FROM (SELECT query, unnest(actors) AS h, generate_subscripts(actors, 1) AS i FROM arrs)"""

RESOLVE_PERSON_URL = f"""
SELECT query, name, url FROM ({PARSE_SITE_SEARCH_HITS}) WHERE hit_kind = 'person' AND pos = 1"""

SLUG_TO_TITLE = f"""
WITH urls AS (SELECT DISTINCT url FROM ({PARSE_SITE_SEARCH_HITS})
              WHERE hit_kind = 'movie' AND url IS NOT NULL),
slugs AS (SELECT url, CASE WHEN contains(url, '/m/')
                           THEN regexp_extract(url, '/m/([^/?]*)', 1) END AS slug FROM urls)
SELECT url, slug,
       CASE WHEN slug IS NOT NULL THEN array_to_string(list_transform(
         string_split(replace(slug, '_', ' '), ' '),
         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END AS title
FROM slugs"""

RESOLVE_TITLE_IDS = "WITH" + SNAPSHOT_ROWS + f""",
titles AS (SELECT DISTINCT title FROM snap WHERE title IS NOT NULL),
hits AS ({PARSE_ID_SEARCH_HITS}),
per_title AS (SELECT {_trim('query')} AS t,
                     min(CASE WHEN pos = 1 THEN (query, id) END) AS first
              FROM hits GROUP BY 1),
details AS (SELECT id, min((query, title_id, id_kind)) AS d
            FROM (SELECT query, {_DETAILS_FIELDS}
                  FROM ({_latest('details')}) WHERE json_valid(body))
            WHERE id IS NOT NULL GROUP BY id)
SELECT t.title, p.first[2] AS search_id, d.d[2] AS title_id, d.d[3] AS id_kind,
       CASE WHEN p.t IS NULL THEN 'no_response' WHEN p.first IS NULL THEN 'no_hits'
            WHEN d.d IS NULL THEN 'no_details' ELSE 'resolved' END AS status
FROM titles t LEFT JOIN per_title p ON p.t = t.title
LEFT JOIN details d ON d.id = p.first[2]"""

SEARCH_KEYS = "WITH" + SNAPSHOT_ROWS + """
SELECT title, lower(title) AS query,
       'https://reviews.example.org/search?search=' || replace(title, ' ', '%20') AS search_url
FROM (SELECT DISTINCT title FROM snap WHERE title IS NOT NULL)"""

LOOKUP_CATALOG_RATING = f"""
WITH resolved AS ({RESOLVE_TITLE_IDS}),
ratings AS ({CONFORM_TITLE_RATINGS})
SELECT r.title, r.title_id, t.average_rating AS imdb_rating, t.num_votes
FROM resolved r LEFT JOIN ratings t ON r.id_kind = 'catalog' AND t.imdb_id = r.title_id
WHERE r.title_id IS NOT NULL"""

NEW_SYNOPSES = f"""
WITH stored AS (SELECT DISTINCT title_id FROM (
                  SELECT {_DETAILS_FIELDS} FROM api_responses
                  WHERE kind = 'details' AND fetched_at < TIMESTAMP '2025-01-03 00:00:00'
                    AND json_valid(body)) WHERE title_id IS NOT NULL),
latest AS (SELECT query, body FROM (
             SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, body) rn
             FROM api_responses
             WHERE kind = 'details' AND fetched_at >= TIMESTAMP '2025-01-03 00:00:00')
           WHERE rn = 1),
incoming AS (SELECT query, {_DETAILS_FIELDS} FROM latest WHERE json_valid(body))
SELECT title_id, arg_min_null(overview, query) AS overview
FROM incoming WHERE title_id IS NOT NULL AND title_id NOT IN (SELECT title_id FROM stored)
GROUP BY title_id"""

SYNOPSIS_REFRESH = f"""
WITH ids AS (SELECT DISTINCT title_id FROM ({RESOLVE_TITLE_IDS}) WHERE title_id IS NOT NULL),
fetches AS (SELECT fetched_at, body, {_DETAILS_FIELDS} FROM api_responses
            WHERE kind = 'details' AND json_valid(body)),
firsts AS (SELECT title_id, arg_min_null(overview, (fetched_at, body)) AS synopsis,
                  CAST(min(fetched_at) AS DATE) AS added
           FROM fetches WHERE title_id IN (SELECT title_id FROM ids) GROUP BY title_id)
SELECT row_number() OVER (ORDER BY added, title_id) AS synopsis_id, title_id, synopsis, added
FROM firsts"""

_CATALOG_TITLE_IDS = f"""
SELECT DISTINCT title_id FROM ({RESOLVE_TITLE_IDS}) WHERE id_kind = 'catalog'"""

CREW_LOOKUP = f"""
WITH crew AS ({CONFORM_CREW}), people AS ({CONFORM_PEOPLE})
SELECT c.imdb_id AS title_id, c.role, c.name_id, p.primary_name
FROM crew c LEFT JOIN people p USING (name_id)
WHERE c.imdb_id IN ({_CATALOG_TITLE_IDS})"""

CAST_LOOKUP = f"""
WITH principals AS ({CONFORM_PRINCIPALS}), people AS ({CONFORM_PEOPLE})
SELECT c.imdb_id AS title_id, c.ordering, c.name_id, p.primary_name, c.category, c.characters
FROM principals c LEFT JOIN people p USING (name_id)
WHERE c.category IN ('actor', 'actress', 'self') AND c.imdb_id IN ({_CATALOG_TITLE_IDS})"""

_CATALOG_CHART_ROWS = "WITH" + SNAPSHOT_ROWS + f""",
ids AS (SELECT title, title_id FROM ({RESOLVE_TITLE_IDS}) WHERE id_kind = 'catalog'),
rows AS (SELECT s.*, i.title_id FROM snap s JOIN ids i ON i.title = s.title)"""

GENRE_SHARE_BY_WEEK = _CATALOG_CHART_ROWS + f""",
titles AS ({CONFORM_TITLES}),
by_genre AS (SELECT r.run_date, r.store_id, r.product_id, unnest(t.genres) AS genre
             FROM rows r JOIN titles t ON t.imdb_id = r.title_id)
SELECT run_date, genre, count(*) AS lines, count(DISTINCT product_id) AS titles,
       count(DISTINCT store_id) AS stores
FROM by_genre GROUP BY run_date, genre"""

DIRECTOR_CHART_COUNTS = _CATALOG_CHART_ROWS + f""",
crew AS ({CONFORM_CREW}), people AS ({CONFORM_PEOPLE}),
joined AS (SELECT r.*, c.name_id FROM rows r
           JOIN crew c ON c.imdb_id = r.title_id AND c.role = 'director'),
counts AS (SELECT name_id, count(DISTINCT title_id) AS titles, count(*) AS lines,
                  count(DISTINCT store_id) AS stores, min(ordering) AS best_ordering
           FROM joined GROUP BY name_id)
SELECT c.name_id, p.primary_name, c.titles, c.lines, c.stores, c.best_ordering
FROM counts c LEFT JOIN people p USING (name_id)"""

AUDIT_FOREIGN_KEYS = f"""
WITH titles AS ({CONFORM_TITLES}), people AS ({CONFORM_PEOPLE}),
principals AS ({CONFORM_PRINCIPALS}), ratings AS ({CONFORM_TITLE_RATINGS}),
crew AS ({CONFORM_CREW}), synopses AS ({SYNOPSIS_REFRESH}),
known AS (SELECT unnest(known_for_titles) AS ref FROM people)
SELECT 'principals' AS "table", 'imdb_id' AS "column", 'titles.imdb_id' AS target,
       (SELECT count(*) FROM principals WHERE imdb_id IS NOT NULL
          AND imdb_id NOT IN (SELECT imdb_id FROM titles WHERE imdb_id IS NOT NULL)) AS violations
UNION ALL SELECT 'principals', 'name_id', 'people.name_id',
       (SELECT count(*) FROM principals WHERE name_id IS NOT NULL
          AND name_id NOT IN (SELECT name_id FROM people WHERE name_id IS NOT NULL))
UNION ALL SELECT 'title_ratings', 'imdb_id', 'titles.imdb_id',
       (SELECT count(*) FROM ratings WHERE imdb_id IS NOT NULL
          AND imdb_id NOT IN (SELECT imdb_id FROM titles WHERE imdb_id IS NOT NULL))
UNION ALL SELECT 'crew', 'imdb_id', 'titles.imdb_id',
       (SELECT count(*) FROM crew WHERE imdb_id IS NOT NULL
          AND imdb_id NOT IN (SELECT imdb_id FROM titles WHERE imdb_id IS NOT NULL))
UNION ALL SELECT 'crew', 'name_id', 'people.name_id',
       (SELECT count(*) FROM crew WHERE name_id IS NOT NULL
          AND name_id NOT IN (SELECT name_id FROM people WHERE name_id IS NOT NULL))
UNION ALL SELECT 'people', 'known_for_titles', 'titles.imdb_id',
       (SELECT count(*) FROM known WHERE ref IS NOT NULL
          AND ref NOT IN (SELECT imdb_id FROM titles WHERE imdb_id IS NOT NULL))
UNION ALL SELECT 'synopses', 'title_id', 'titles.imdb_id',
       (SELECT count(*) FROM synopses WHERE title_id IS NOT NULL
          AND title_id NOT IN (SELECT imdb_id FROM titles WHERE imdb_id IS NOT NULL))"""


BY_QUERY: dict[str, str] = {
    "chart_snapshots": CHART_SNAPSHOTS,
    "chart_rejects": CHART_REJECTS,
    "clean_chart_lines": CLEAN_CHART_LINES,
    "previous_snapshot_dates": PREVIOUS_SNAPSHOT_DATES,
    "chart_history_backfill": CHART_HISTORY_BACKFILL,
    "scd2_merge": SCD2_MERGE,
    "current_chart": CURRENT_CHART,
    "chart_as_of": CHART_AS_OF,
    "history_as_of": HISTORY_AS_OF,
    "scd2_first_load": SCD2_FIRST_LOAD,
    "scd2_classify": SCD2_CLASSIFY,
    "rank_movement": RANK_MOVEMENT,
    "chart_churn": CHART_CHURN,
    "weeks_on_chart": WEEKS_ON_CHART,
    "title_reach": TITLE_REACH,
    "late_captures": LATE_CAPTURES,
    "stale_stores": STALE_STORES,
    "snapshot_for_date": SNAPSHOT_FOR_DATE,
    "chart_csv_export": CHART_CSV_EXPORT,
    "history_invariants_audit": HISTORY_INVARIANTS_AUDIT,
    "conform_titles": CONFORM_TITLES,
    "conform_people": CONFORM_PEOPLE,
    "conform_principals": CONFORM_PRINCIPALS,
    "conform_title_ratings": CONFORM_TITLE_RATINGS,
    "conform_crew": CONFORM_CREW,
    "conform_title_akas": CONFORM_TITLE_AKAS,
    "catalog_ingest": CATALOG_INGEST,
    "known_for_lookup": KNOWN_FOR_LOOKUP,
    "namesake_groups": NAMESAKE_GROUPS,
    "lookup_id_by_title": LOOKUP_ID_BY_TITLE,
    "catalog_title_candidates": CATALOG_TITLE_CANDIDATES,
    "audit_keys": AUDIT_KEYS,
    "latest_responses": LATEST_RESPONSES,
    "parse_id_search_hits": PARSE_ID_SEARCH_HITS,
    "parse_movie_details": PARSE_MOVIE_DETAILS,
    "parse_site_search_hits": PARSE_SITE_SEARCH_HITS,
    "resolve_person_url": RESOLVE_PERSON_URL,
    "slug_to_title": SLUG_TO_TITLE,
    "resolve_title_ids": RESOLVE_TITLE_IDS,
    "search_keys": SEARCH_KEYS,
    "lookup_catalog_rating": LOOKUP_CATALOG_RATING,
    "new_synopses": NEW_SYNOPSES,
    "synopsis_refresh": SYNOPSIS_REFRESH,
    "crew_lookup": CREW_LOOKUP,
    "cast_lookup": CAST_LOOKUP,
    "genre_share_by_week": GENRE_SHARE_BY_WEEK,
    "director_chart_counts": DIRECTOR_CHART_COUNTS,
    "audit_foreign_keys": AUDIT_FOREIGN_KEYS,
}
