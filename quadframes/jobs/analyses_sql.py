"""DuckDB reference queries for the jobs in ``jobs.analyses``."""

from quadframes.jobs import common_sql as sql

_EMPLOYERS = sql.select_links("employer", "person", "org")
_CREATORS = sql.select_links("creator", "work", "creator")
_HOMES = sql.select_links("lives_in", "person", "place")
_ORG_LOCATIONS = sql.select_links("based_in", "org", "place")
_PRICES = f"""(SELECT s AS "work", o, dt, {sql.NUMBER} AS amount FROM {sql.select_triples("price")})"""

FILTER_BY_VALUE = f"""
SELECT "work", prices.o AS price_text, dt AS price_dt, dates.o AS published_text, amount AS price,
    published
FROM {_PRICES} prices
    JOIN (SELECT s, o, {sql.INSTANT} AS published FROM {sql.select_triples("published")}) dates
        ON s = "work"
WHERE amount >= 20 AND amount < 100 AND published >= TIMESTAMPTZ '2020-01-01 00:00:00+00'"""

EXTEND_COMPUTED_VALUE = f"""
SELECT s AS org, b.o AS budget, h.o AS staff,
    if(h.v <> 0 AND isfinite(b.v / h.v), b.v / h.v, NULL) AS per_head
FROM (SELECT s, o, {sql.NUMBER} AS v FROM {sql.select_triples("budget")}) b
    JOIN (SELECT s, o, {sql.NUMBER} AS v FROM {sql.select_triples("staff")}) h USING (s)"""

JOIN_STAR = f"""
SELECT person, n.o AS name, a.o AS age, a.dt AS age_dt, org, place
FROM {_EMPLOYERS} JOIN {_HOMES} USING (person)
    JOIN {sql.select_triples("name")} n ON n.s = person
    JOIN {sql.select_triples("age")} a ON a.s = person"""

JOIN_CHAIN = f"""
SELECT "catalog", "work", person, org, place
FROM {sql.select_links("lists", "catalog", "work")} JOIN {_CREATORS} USING ("work")
    JOIN {_EMPLOYERS} ON person = creator JOIN {_ORG_LOCATIONS} USING (org)"""

JOIN_CYCLE = f"""
SELECT a, b, c
FROM {sql.select_links("likes", "a", "b")} JOIN {sql.select_links("likes", "b", "c")} USING (b)
    JOIN {sql.select_links("likes", "c", "a")} USING (c, a)
WHERE a < b AND a < c AND b <> c"""

OPTIONAL_WITH_CONDITION = f"""
SELECT c."work", creator, o AS price, dt AS price_dt
FROM {_CREATORS} c LEFT JOIN {_PRICES} p ON c."work" = p."work" AND amount < 50"""

JOIN_ON_UNBOUND = f"""
WITH l AS (FROM {_EMPLOYERS} LEFT JOIN {_HOMES} USING (person)),
r AS (FROM (SELECT DISTINCT s AS org FROM {sql.select_triples("name")}) LEFT JOIN {_ORG_LOCATIONS} USING (org))
SELECT person, org, coalesce(l.place, r.place) AS place, CASE
    WHEN l.place = r.place THEN 'both' WHEN l.place IS NOT NULL THEN 'left'
    WHEN r.place IS NOT NULL THEN 'right' ELSE 'neither' END AS bound_by
FROM l JOIN r USING (org)
WHERE l.place = r.place OR l.place IS NULL OR r.place IS NULL"""

EXISTS_AND_NOT_EXISTS = f"""
FROM {_EMPLOYERS}
WHERE person IN (SELECT creator FROM {_CREATORS})
    AND person NOT IN (SELECT s FROM {sql.select_triples("email")})"""

UNION_PATTERNS = f"""
SELECT person AS x, place, NULL AS email FROM {_HOMES}
UNION ALL SELECT s, NULL, o FROM {sql.select_triples("email")}
UNION ALL SELECT person, place, NULL FROM {_EMPLOYERS} JOIN {_ORG_LOCATIONS} USING (org)"""

MINUS_PATTERNS = f"""
FROM (FROM {sql.select_links("likes", "a", "b")} EXCEPT SELECT o, s FROM {sql.select_links("likes")})
WHERE a NOT IN (SELECT s FROM {sql.select_links("mentor")})"""

AGGREGATE_BY_GROUP = f"""
SELECT creator, count(DISTINCT "work") AS works, count(*) AS prices, count(amount) AS numbers,
    sum(amount) AS total, avg(amount) AS mean, min(amount) AS lowest, max(amount) AS highest
FROM {_CREATORS} JOIN {_PRICES} USING ("work")
GROUP BY creator HAVING works >= 2"""

CONCAT_BY_GROUP = f"""
SELECT org, count(DISTINCT person) AS people, string_agg(DISTINCT o, '; ' ORDER BY o) AS names
FROM {_EMPLOYERS} JOIN {sql.select_triples("name")} ON s = person
WHERE dt IS NOT NULL GROUP BY org"""

ORDER_ALL_TERMS = f"""
SELECT row_number() OVER (ORDER BY
    CASE WHEN dt IS NULL THEN if(starts_with(o, '_:'), 1, 2)
        WHEN amount IS NOT NULL THEN 3 WHEN moment IS NOT NULL THEN 4 ELSE 5 END,
    amount, moment, o, dt NULLS FIRST, lang NULLS FIRST, s, p) - 1 AS position, {sql.TRIPLE}
FROM (SELECT *, {sql.NUMBER} AS amount, {sql.INSTANT} AS moment FROM {sql.TRIPLES})"""

ORDER_AND_PAGE = f"""
SELECT row_number() OVER (ORDER BY age DESC,
    CASE WHEN o IS NULL THEN 0 WHEN dt IS NOT NULL THEN 3
        WHEN starts_with(o, '_:') THEN 1 ELSE 2 END,
    o, s) - 1 AS position, s AS person, age, o AS email
FROM (SELECT s, {sql.NUMBER} AS age FROM {sql.select_triples("age")})
    LEFT JOIN {sql.select_triples("email")} USING (s)
WHERE age IS NOT NULL
ORDER BY position LIMIT 100 OFFSET 10"""

TOP_PER_GROUP = f"""
SELECT org, person, count(*) AS likes
FROM {_EMPLOYERS} JOIN {sql.select_links("likes", "fan", "person")} USING (person)
GROUP BY org, person
QUALIFY rank() OVER (PARTITION BY org ORDER BY count(*) DESC) = 1"""
