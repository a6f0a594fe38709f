"""DuckDB SQL stating what several jobs return, written apart from the DataFrame code.

Each constant is one query over the raw Parquet tables registered as views
under their own names (acervus, busstops, raw_loans, loan_requests, ...).
It restates the job's rules in plain SQL so tests can compare the two
results row for row.  The small helpers below only spell out the shared
cleaning rules (trim spaces, blank is NULL; strict day-first dates).
"""

from __future__ import annotations


def _clean(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def _whole(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _rounded(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(round(TRY_CAST({x} AS DECIMAL(38,18))) AS INTEGER) END)"
    )


def _day(x: str, sep: str) -> str:
    s = {"-": "-", ".": "[.]", "/": "/"}[sep]
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}{s}[0-9]{{2}}{s}[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d{sep}%m{sep}%Y') AS DATE) END)"
    )


def _ts(x: str, layout: str) -> str:
    rx = {
        "dot": "[0-9]{2}[.][0-9]{2}[.][0-9]{4} // [0-9]{2}:[0-9]{2}:[0-9]{2}",
        "slash": "[0-9]{2}/[0-9]{2}/[0-9]{4}  [0-9]{2}:[0-9]{2}:[0-9]{2}",
    }[layout]
    fmt = {"dot": "%d.%m.%Y // %H:%M:%S", "slash": "%d/%m/%Y  %H:%M:%S"}[layout]
    return f"(CASE WHEN regexp_full_match({x}, '{rx}') THEN CAST(try_strptime({x}, '{fmt}') AS TIMESTAMP) END)"


C = _clean

LOAD_BOOKS = f"""
WITH a AS (
  SELECT {C('title')} AS title, {C('main_author')} AS author, {C('pub_country')} AS country,
         {C('original_language')} AS language, {_rounded(C('pub_date'))} AS pub_date, {C('alt_title')} AS alt_title,
         {C('topic')} AS topic, {C('content_notes')} AS content, {C('awards')} AS awards
  FROM acervus)
SELECT title, author, min(country) AS country, min(language) AS language, min(pub_date) AS pub_date,
       min(alt_title) AS alt_title, min(topic) AS topic, min(content) AS content, min(awards) AS awards
FROM a WHERE title IS NOT NULL AND author IS NOT NULL
GROUP BY title, author
"""

LOAD_MORE_AUTHORS = f"""
SELECT {C('title')} AS title, {C('main_author')} AS main_author, {C('other_authors')} AS alt_authors,
       max({C('mention_authors')}) AS mentions
FROM acervus
WHERE {C('other_authors')} IS NOT NULL AND {C('title')} IS NOT NULL AND {C('main_author')} IS NOT NULL
GROUP BY 1, 2, 3
"""

_EDITION_COLS = [
    ("title", "title"), ("author", "main_author"), ("alt_languages", "other_languages"), ("edition", "edition"),
    ("publisher", "publisher"), ("extension", "extension"), ("series", "series"), ("copyright", "copyright"),
    ("pub_place", "pub_place"), ("dimensions", "dimensions"), ("phy_features", "physical_features"),
    ("materials", "attached_materials"), ("notes", "notes"), ("national_lib_id", "national_lib_id"), ("url", "url"),
]

_EDITIONS_BODY = (
    f"SELECT {C('isbn')} AS isbn, coalesce(min({C('main_language')}), 'Spanish') AS language, "
    + ", ".join(f"min({C(src)}) AS {dst}" for dst, src in _EDITION_COLS)
    + f" FROM acervus WHERE {C('isbn')} IS NOT NULL GROUP BY 1"
)

LOAD_EDITIONS = f"""
SELECT isbn, title, author, language, alt_languages, edition, publisher, extension, series, copyright, pub_place,
       dimensions, phy_features, materials, notes, national_lib_id, url
FROM ({_EDITIONS_BODY})
"""

LOAD_COPIES = f"""
SELECT DISTINCT {C('signature')} AS signature, {C('isbn')} AS isbn, 'G' AS condition,
       CAST(NULL AS VARCHAR) AS comments, CAST(NULL AS TIMESTAMP) AS deregistered
FROM acervus WHERE {C('signature')} IS NOT NULL
"""

LOAD_MUNICIPALITIES = f"""
SELECT DISTINCT {C('town')} AS town, {C('province')} AS province, {_whole(C('population'))} AS population FROM busstops
"""

LOAD_ROUTES = f"SELECT DISTINCT {C('route_id')} AS route_id FROM busstops"

_BIRTH = (
    f"CASE WHEN {C('lib_birthdate')} = '29-02-1970' THEN DATE '1970-03-01' "
    f"ELSE {_day(C('lib_birthdate'), '-')} END"
)

LOAD_DRIVERS = f"""
SELECT DISTINCT * FROM (
  SELECT {C('lib_passport')} AS passport, {C('lib_email')} AS email, {C('lib_fullname')} AS fullname,
         {_BIRTH} AS birthdate, {_whole(C('lib_phone'))} AS phone, {C('lib_address')} AS address,
         {_day(C('cont_start'), '.')} AS cont_start, {_day(C('cont_end'), '.')} AS cont_end
  FROM busstops) WHERE birthdate IS NOT NULL
"""

LOAD_BIBUSES = f"""
SELECT {C('plate')} AS plate, max({_ts(C('last_itv'), 'dot')}) AS last_itv, min({_day(C('next_itv'), '.')}) AS next_itv
FROM busstops WHERE {C('plate')} IS NOT NULL GROUP BY 1
"""

LOAD_ASSIGN_DRV = f"""
SELECT DISTINCT {C('lib_passport')} AS passport, {_day(C('stopdate'), '-')} AS taskdate, {C('route_id')} AS route_id
FROM busstops
"""

LOAD_ASSIGN_BUS = f"""
SELECT DISTINCT {C('plate')} AS plate, {_day(C('stopdate'), '-')} AS taskdate, {C('route_id')} AS route_id FROM busstops
"""

LOAD_STOPS = f"""
SELECT DISTINCT {C('town')} AS town, {C('province')} AS province, {C('address')} AS address, {C('route_id')} AS route_id,
       CAST(substr(stoptime, 1, 2) AS INTEGER) * 60 + CAST(substr(stoptime, 4, 2) AS INTEGER) AS stoptime
FROM busstops
WHERE regexp_full_match(substr(stoptime, 1, 2), '[0-9]{{2}}') AND regexp_full_match(substr(stoptime, 4, 2), '[0-9]{{2}}')
"""

LOAD_SERVICES = f"""
SELECT DISTINCT {C('town')} AS town, {C('province')} AS province, {C('plate')} AS bus,
       {_day(C('stopdate'), '-')} AS taskdate, {C('lib_passport')} AS passport
FROM busstops
"""

_USERS = f"""
WITH b AS (
  SELECT DISTINCT {C('user_id')} AS user_id, {C('passport')} AS id_card, {C('name')} AS name, {C('surname1')} AS surname1,
         {C('surname2')} AS surname2, {_day(C('birthdate'), '/')} AS birthdate, {C('town')} AS town,
         {_day(f"substr({C('date_time')}, 1, 10)", '/')} AS day, {C('address')} AS address, {C('email')} AS email,
         {_whole(C('phone'))} AS phone
  FROM raw_loans),
s AS (
  SELECT DISTINCT {C('town')} AS town, {C('province')} AS province, {_day(C('stopdate'), '-')} AS day,
         CASE {C('has_library')} WHEN 'Y' THEN 'L' WHEN 'N' THEN 'P' END AS type
  FROM busstops),
j AS (
  SELECT b.*, s.province, s.type,
         row_number() OVER (PARTITION BY b.user_id ORDER BY b.day NULLS FIRST, b.town NULLS FIRST, s.province NULLS FIRST,
            s.type NULLS FIRST, b.id_card NULLS FIRST, b.name NULLS FIRST, b.surname1 NULLS FIRST, b.surname2 NULLS FIRST,
            b.birthdate NULLS FIRST, b.address NULLS FIRST, b.email NULLS FIRST, b.phone NULLS FIRST) AS rn
  FROM b JOIN s ON b.town = s.town AND b.day = s.day
  WHERE b.user_id IS NOT NULL)
SELECT user_id, id_card, name, surname1, surname2, birthdate, town, province, address, email, phone, type,
       CAST(NULL AS DATE) AS ban_up2
FROM j WHERE rn = 1
"""

LOAD_USERS = _USERS

_SERVICES = LOAD_SERVICES
_COPIES = LOAD_COPIES

_LOANS = f"""
WITH u AS ({_USERS}),
sv AS ({_SERVICES}),
cp AS ({_COPIES}),
r AS (
  SELECT {C('signature')} AS signature, {C('user_id')} AS user_id,
         {_day(f"substr({C('date_time')}, 1, 10)", '/')} AS stopdate,
         TRY_CAST(substr({C('date_time')}, 13, 2) AS INTEGER) * 60 + TRY_CAST(substr({C('date_time')}, 16, 2) AS INTEGER) AS time,
         {_ts(C('"return"'), 'slash')} AS ret
  FROM raw_loans)
SELECT DISTINCT r.signature, r.user_id, r.stopdate, u.town, u.province, 'L' AS type, r.time, r.ret AS "return"
FROM r JOIN u ON r.user_id = u.user_id
WHERE EXISTS (SELECT 1 FROM sv WHERE sv.taskdate = r.stopdate AND sv.town = u.town AND sv.province = u.province)
  AND EXISTS (SELECT 1 FROM cp WHERE cp.signature = r.signature)
"""

LOAD_LOANS = _LOANS

LOAD_POSTS = f"""
WITH l AS ({_LOANS}),
p AS (
  SELECT DISTINCT {C('signature')} AS signature, {C('user_id')} AS user_id,
         {_day(f"substr({C('date_time')}, 1, 10)", '/')} AS stopdate, {_ts(C('post_date'), 'slash')} AS post_date,
         {C('post')} AS text, {_whole(C('likes'))} AS likes, {_whole(C('dislikes'))} AS dislikes
  FROM raw_loans)
SELECT * FROM p
WHERE text IS NOT NULL
  AND EXISTS (SELECT 1 FROM l WHERE l.signature = p.signature AND l.user_id = p.user_id AND l.stopdate = p.stopdate)
"""

_EDITION_LANGUAGES = f"""
SELECT DISTINCT title, author, isbn, code AS language FROM (
  SELECT title, author, isbn, substr(language, 1, 3) AS code FROM ({_EDITIONS_BODY})
  UNION ALL SELECT title, author, isbn, substr(alt_languages, 1, 3) FROM ({_EDITIONS_BODY}) WHERE length(alt_languages) >= 3
  UNION ALL SELECT title, author, isbn, substr(alt_languages, 4, 3) FROM ({_EDITIONS_BODY}) WHERE length(alt_languages) >= 6
  UNION ALL SELECT title, author, isbn, substr(alt_languages, 7, 3) FROM ({_EDITIONS_BODY}) WHERE length(alt_languages) >= 9
) WHERE code IS NOT NULL
"""

EDITION_LANGUAGES = _EDITION_LANGUAGES

_MULTILINGUAL = f"""
SELECT title, author, count(DISTINCT language) AS language_count
FROM ({_EDITION_LANGUAGES}) GROUP BY title, author HAVING count(DISTINCT language) >= 3
"""

MULTILINGUAL_BOOKS = _MULTILINGUAL

_NEVER_LOANED = f"""
WITH e AS ({_EDITIONS_BODY}), cp AS ({_COPIES}), l AS ({_LOANS})
SELECT DISTINCT e.title, e.author FROM e
WHERE NOT EXISTS (
  SELECT 1 FROM e e2 JOIN cp ON cp.isbn = e2.isbn
  WHERE e2.title IS NOT DISTINCT FROM e.title AND e2.author IS NOT DISTINCT FROM e.author
    AND cp.signature IN (SELECT signature FROM l))
"""

NEVER_LOANED_BOOKS = _NEVER_LOANED

UNREAD_MULTILINGUAL_BOOKS = f"""
SELECT m.title, m.author, m.language_count
FROM ({_MULTILINGUAL}) m JOIN ({_NEVER_LOANED}) n ON m.title = n.title AND m.author = n.author
ORDER BY m.title, m.author
"""

AWARD_LOOKUP = f"""
WITH b AS ({LOAD_BOOKS}),
n AS (SELECT q.query_id, q.award, (SELECT count(*) FROM b WHERE b.awards = q.award) AS n FROM award_queries q)
SELECT query_id, award,
       CASE WHEN n = 1 AND length(award) <= 100 THEN award ELSE 'error' END AS result,
       CASE WHEN n = 0 THEN 'no_data' WHEN n >= 2 THEN 'too_many_rows' WHEN length(award) > 100 THEN 'too_long'
            ELSE 'ok' END AS status
FROM n
"""

ROUTE_COUNT = f"""
SELECT 'Routes: ' || CAST(count(route_id) AS VARCHAR) AS message, count(route_id) AS route_count
FROM ({LOAD_ROUTES})
"""

STAGING_DUPLICATE_ROWS = """
SELECT 'acervus' AS table_name, (SELECT count(*) FROM acervus) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM acervus)) AS distinct_rows,
       (SELECT count(*) FROM acervus) - (SELECT count(*) FROM (SELECT DISTINCT * FROM acervus)) AS repeated
UNION ALL
SELECT 'busstops', (SELECT count(*) FROM busstops), (SELECT count(*) FROM (SELECT DISTINCT * FROM busstops)),
       (SELECT count(*) FROM busstops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM busstops))
UNION ALL
SELECT 'raw_loans', (SELECT count(*) FROM raw_loans), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_loans)),
       (SELECT count(*) FROM raw_loans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_loans))
"""

CONFLICTING_NATIONAL_IDS = f"""
WITH p AS (
  SELECT DISTINCT {C('isbn')} AS isbn, {C('national_lib_id')} AS national_lib_id FROM acervus
  WHERE {C('isbn')} IS NOT NULL AND {C('national_lib_id')} IS NOT NULL),
g AS (SELECT isbn, min(national_lib_id) AS kept_id FROM p GROUP BY isbn HAVING count(*) >= 2)
SELECT p.isbn, p.national_lib_id, p.national_lib_id = g.kept_id AS kept FROM p JOIN g USING (isbn)
"""

USERS_IN_SEVERAL_TOWNS = f"""
SELECT user_id, count(DISTINCT town) AS n_towns, list_sort(list(DISTINCT town)) AS towns
FROM (SELECT {C('user_id')} AS user_id, {C('town')} AS town FROM raw_loans)
WHERE user_id IS NOT NULL AND town IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT town) >= 2
"""

COPY_IN_SERVICE = f"""
SELECT r.request_id, EXISTS (SELECT 1 FROM ({_COPIES}) c WHERE c.signature = r.signature AND c.deregistered IS NULL)
       AS in_service
FROM loan_requests r
"""

USER_STANDING = f"""
SELECT r.request_id, u.user_id IS NOT NULL AS user_exists, u.town, u.province,
       coalesce(u.ban_up2 >= CAST(r.request_ts AS DATE), false) AS banned
FROM loan_requests r LEFT JOIN ({_USERS}) u ON u.user_id = r.user_id
"""

LOAN_PROVENANCE = f"""
WITH l AS ({_LOANS}), cp AS ({_COPIES}), e AS ({_EDITIONS_BODY}), b AS ({LOAD_BOOKS})
SELECT l.user_id, l.signature, l.stopdate, l.type, cp.isbn, e.title, e.author
FROM l JOIN cp ON cp.signature = l.signature JOIN e ON e.isbn = cp.isbn
WHERE EXISTS (SELECT 1 FROM b WHERE b.title = e.title AND b.author = e.author)
"""

AVAILABLE_COPIES = f"""
WITH cp AS ({_COPIES}), l AS ({_LOANS}),
f AS (
  SELECT DISTINCT r.request_id, cp.signature FROM reservation_requests r JOIN cp ON cp.isbn = r.isbn
  WHERE cp.deregistered IS NULL AND NOT EXISTS (
    SELECT 1 FROM l WHERE l.signature = cp.signature AND l.type IN ('L', 'R') AND l."return" IS NULL
      AND l.stopdate BETWEEN r.date AND r.date + INTERVAL 14 DAY))
SELECT request_id, signature, count(*) OVER (PARTITION BY request_id) AS n_available FROM f
"""

BACKFILL_READ_COUNTS = f"""
WITH b AS ({LOAD_BOOKS}), cp AS ({_COPIES}), e AS ({_EDITIONS_BODY}), l AS ({_LOANS}),
sb AS (
  SELECT cp.signature, min(e.title) AS title, min(e.author) AS author FROM cp JOIN e ON e.isbn = cp.isbn
  GROUP BY cp.signature HAVING count(DISTINCT e.isbn) = 1),
reads AS (SELECT sb.title, sb.author, count(*) AS n FROM l JOIN sb ON sb.signature = l.signature GROUP BY 1, 2)
SELECT b.title, b.author, coalesce(reads.n, 0) AS lecturas
FROM b LEFT JOIN reads ON reads.title = b.title AND reads.author = b.author
"""

SCREEN_POSTS = f"""
SELECT s.submission_id,
       CASE WHEN u.user_id IS NULL OR u.type = 'L' THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN u.user_id IS NULL THEN -20002 WHEN u.type = 'L' THEN -20001 END AS code
FROM post_submissions s LEFT JOIN ({_USERS}) u ON u.user_id = s.user_id
"""

DECIDE_RESERVATIONS = f"""
WITH u AS ({_USERS}), cp AS ({_COPIES}), l AS ({_LOANS}),
av AS (
  SELECT DISTINCT r.request_id, cp.signature FROM reservation_requests r JOIN cp ON cp.isbn = r.isbn
  WHERE cp.deregistered IS NULL AND NOT EXISTS (
    SELECT 1 FROM l WHERE l.signature = cp.signature AND l.type IN ('L', 'R') AND l."return" IS NULL
      AND l.stopdate BETWEEN r.date AND r.date + INTERVAL 14 DAY)),
pick AS (SELECT request_id, min(signature) AS s FROM av GROUP BY request_id),
q AS (SELECT user_id, count(*) AS n FROM l WHERE "return" IS NULL AND type IN ('L', 'R') GROUP BY user_id)
SELECT r.request_id,
       CASE WHEN u.user_id IS NULL THEN 'unknown_user' WHEN pick.s IS NULL THEN 'no_copy' ELSE 'accepted' END AS status,
       CASE WHEN u.user_id IS NOT NULL THEN pick.s END AS signature,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(u.ban_up2 >= CAST(r.request_ts AS DATE), false) END AS banned,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(q.n >= 2, false) END AS at_quota
FROM reservation_requests r
LEFT JOIN u ON u.user_id = r.user_id
LEFT JOIN pick ON pick.request_id = r.request_id
LEFT JOIN q ON q.user_id = r.user_id
"""

CHECK_UNIQUE = f"""
SELECT 'editions' AS table_name, 'unique:national_lib_id' AS rule, national_lib_id AS row_key, count(*) AS n_rows
FROM ({_EDITIONS_BODY}) WHERE national_lib_id IS NOT NULL GROUP BY national_lib_id HAVING count(*) >= 2
UNION ALL
SELECT 'assign_bus', 'unique:taskdate,route_id', strftime(taskdate, '%Y-%m-%d') || '|' || route_id, count(*)
FROM ({LOAD_ASSIGN_BUS}) WHERE taskdate IS NOT NULL AND route_id IS NOT NULL
GROUP BY taskdate, route_id HAVING count(*) >= 2
"""

_BOOK_ATTRS = [
    ("country", "pub_country"), ("language", "original_language"), ("alt_title", "alt_title"),
    ("topic", "topic"), ("content", "content_notes"), ("awards", "awards"),
]

CONFLICTING_BOOK_ATTRIBUTES = (
    "WITH a AS (SELECT " + C("title") + " AS title, " + C("main_author") + " AS author, "
    + ", ".join(f"{C(src)} AS {dst}" for dst, src in _BOOK_ATTRS)
    + ", " + _rounded(C("pub_date")) + " AS pub_date FROM acervus), v AS ("
    + " UNION ALL ".join(
        f"SELECT title, author, '{dst}' AS attribute, {dst} AS value, CAST(NULL AS INTEGER) AS num FROM a "
        f"WHERE {dst} IS NOT NULL"
        for dst, _ in _BOOK_ATTRS
    )
    + " UNION ALL SELECT title, author, 'pub_date', CAST(pub_date AS VARCHAR), pub_date FROM a WHERE pub_date IS NOT NULL)"
    + " SELECT title, author, attribute, count(DISTINCT value) AS n_values,"
    + " CASE WHEN attribute = 'pub_date' THEN CAST(min(num) AS VARCHAR) ELSE min(value) END AS chosen"
    + " FROM v WHERE title IS NOT NULL AND author IS NOT NULL GROUP BY title, author, attribute"
    + " HAVING count(DISTINCT value) >= 2"
)

# Job name -> DuckDB SQL stating its result.
OVERDUE_NOTICES = f"""
WITH loans AS ({LOAD_LOANS}), users AS ({LOAD_USERS})
SELECT o.user_id, u.email, u.phone, o.signatures, o.oldest_due
FROM (SELECT user_id, list_sort(list(DISTINCT signature)) AS signatures, min(stopdate + 14) AS oldest_due
      FROM loans WHERE "return" IS NULL AND stopdate + 14 < DATE '2025-07-01' GROUP BY user_id) o
LEFT JOIN users u USING (user_id)
"""

ROUTE_USAGE = f"""
WITH loans AS ({LOAD_LOANS}), services AS ({LOAD_SERVICES}), assign_bus AS ({LOAD_ASSIGN_BUS}),
run AS (
  SELECT DISTINCT b.route_id, s.town, s.province, s.taskdate
  FROM services s JOIN assign_bus b ON b.plate = s.bus AND b.taskdate = s.taskdate
  WHERE b.route_id IS NOT NULL AND s.town IS NOT NULL AND s.province IS NOT NULL)
SELECT r.route_id, CAST(date_trunc('month', r.taskdate) AS DATE) AS month,
       count(DISTINCT (r.town, r.province, r.taskdate)) AS services,
       count(DISTINCT CASE WHEN l.user_id IS NULL THEN (r.town, r.province, r.taskdate) END) AS idle_services,
       count(l.user_id) AS loans, count(DISTINCT l.user_id) AS borrowers
FROM run r LEFT JOIN loans l ON l.town = r.town AND l.province = r.province AND l.stopdate = r.taskdate
GROUP BY 1, 2
"""

REPAIR_CATALOGUE_KEYS = f"""
WITH keys AS (
  SELECT DISTINCT 'books' AS table_name, [title, author] AS parts FROM ({LOAD_BOOKS})
  UNION ALL SELECT DISTINCT 'editions', [isbn] FROM ({LOAD_EDITIONS})
  UNION ALL SELECT DISTINCT 'copies', [signature] FROM ({LOAD_COPIES})),
stripped AS (
  SELECT *, list_transform(parts, lambda p: regexp_replace(p, '^[\\x09-\\x0D ]+|[\\x09-\\x0D ]+$', '', 'g')) AS clean FROM keys)
SELECT table_name, array_to_string(parts, '|') AS row_key,
       CASE WHEN NOT list_contains(clean, '') THEN array_to_string(clean, '|') END AS clean_key,
       NOT list_contains(clean, '') AND (SELECT count(*) FROM stripped o WHERE o.table_name = s.table_name AND o.clean = s.clean) > 1 AS merged
FROM stripped s WHERE parts <> clean
"""

BY_QUERY: dict[str, str] = {
    "overdue_notices": OVERDUE_NOTICES,
    "route_usage": ROUTE_USAGE,
    "repair_catalogue_keys": REPAIR_CATALOGUE_KEYS,
    "load_books": LOAD_BOOKS,
    "load_more_authors": LOAD_MORE_AUTHORS,
    "load_editions": LOAD_EDITIONS,
    "load_copies": LOAD_COPIES,
    "load_municipalities": LOAD_MUNICIPALITIES,
    "load_routes": LOAD_ROUTES,
    "load_drivers": LOAD_DRIVERS,
    "load_bibuses": LOAD_BIBUSES,
    "load_assign_drv": LOAD_ASSIGN_DRV,
    "load_assign_bus": LOAD_ASSIGN_BUS,
    "load_stops": LOAD_STOPS,
    "load_services": LOAD_SERVICES,
    "load_users": LOAD_USERS,
    "load_loans": LOAD_LOANS,
    "load_posts": LOAD_POSTS,
    "edition_languages": EDITION_LANGUAGES,
    "multilingual_books": MULTILINGUAL_BOOKS,
    "never_loaned_books": NEVER_LOANED_BOOKS,
    "unread_multilingual_books": UNREAD_MULTILINGUAL_BOOKS,
    "award_lookup": AWARD_LOOKUP,
    "route_count": ROUTE_COUNT,
    "staging_duplicate_rows": STAGING_DUPLICATE_ROWS,
    "conflicting_national_ids": CONFLICTING_NATIONAL_IDS,
    "users_in_several_towns": USERS_IN_SEVERAL_TOWNS,
    "copy_in_service": COPY_IN_SERVICE,
    "user_standing": USER_STANDING,
    "loan_provenance": LOAN_PROVENANCE,
    "available_copies": AVAILABLE_COPIES,
    "backfill_read_counts": BACKFILL_READ_COUNTS,
    "screen_posts": SCREEN_POSTS,
    "decide_reservations": DECIDE_RESERVATIONS,
    "check_unique": CHECK_UNIQUE,
    "conflicting_book_attributes": CONFLICTING_BOOK_ATTRIBUTES,
}
