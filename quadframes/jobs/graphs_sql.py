"""DuckDB reference queries for the jobs in ``jobs.graphs``."""

from quadframes.jobs import common_sql as sql

PATH_CLOSURE = f"""
WITH RECURSIVE edges AS {sql.select_links("within")},
paths(s, ancestor, hops) USING KEY (s, ancestor) AS (
    SELECT s, o, 1 FROM edges
    UNION ALL
    SELECT DISTINCT paths.s, edges.o, hops + 1 FROM paths JOIN edges ON edges.s = ancestor
    WHERE NOT EXISTS (FROM recurring.paths known
        WHERE known.s = paths.s AND known.ancestor = edges.o))
FROM paths"""

PATH_DISTANCE_TO_TARGET = f"""
WITH RECURSIVE edges AS {sql.select_links("likes")},
reached(s, hops, via) USING KEY (s) AS (
    SELECT 'urn:x:person:0', 0, NULL::VARCHAR
    UNION ALL
    SELECT edges.s, min(hops) + 1, min(edges.o) FROM reached JOIN edges ON edges.o = reached.s
    WHERE edges.s NOT IN (SELECT s FROM recurring.reached) GROUP BY edges.s)
FROM reached"""

INFER_TYPES = f"""
WITH RECURSIVE holds AS (
    SELECT DISTINCT s, p, o, dt FROM quads
    UNION
    SELECT h.s, r.o, h.o, h.dt FROM holds h JOIN ontology r
        ON r.s = h.p AND r.p = '{sql.RDFS}subPropertyOf'),
direct AS (
    SELECT s, o AS class FROM holds WHERE p = '{sql.RDF}type' AND dt IS NULL
    UNION SELECT h.s, r.o FROM holds h JOIN ontology r ON r.s = h.p AND r.p = '{sql.RDFS}domain'
    UNION SELECT h.o, r.o FROM holds h JOIN ontology r ON r.s = h.p AND r.p = '{sql.RDFS}range'
    WHERE dt IS NULL),
members AS (
    FROM direct
    UNION SELECT m.s, r.o FROM members m JOIN ontology r ON r.s = class
        AND r.p = '{sql.RDFS}subClassOf')
SELECT s, class,
    EXISTS (FROM {sql.LINKS} l WHERE l.s = m.s AND p = '{sql.RDF}type' AND o = class) AS stated
FROM members m"""

INFER_LINKS = f"""
WITH RECURSIVE rules AS (
    SELECT s AS premise, o AS conclusion, false AS inverts FROM ontology
    WHERE p = '{sql.RDFS}subPropertyOf'
    UNION SELECT unnest([s, o]), unnest([o, s]), true FROM ontology WHERE p = '{sql.OWL}inverseOf'),
holds AS (
    FROM {sql.TRIPLES}
    UNION
    SELECT if(inverts, o, s), conclusion, if(inverts, s, o), dt, if(inverts, NULL, lang)
    FROM holds JOIN rules ON premise = p WHERE dt IS NULL OR NOT inverts)
FROM holds EXCEPT FROM {sql.TRIPLES}"""

MERGE_SAME_ENTITIES = f"""
WITH RECURSIVE edges AS (
    SELECT unnest([s, o]) AS member, unnest([o, s]) AS other FROM {sql.LINKS}
    WHERE p = '{sql.OWL}sameAs'),
same AS (FROM edges UNION SELECT same.member, edges.other
    FROM same JOIN edges ON edges.member = same.other),
names AS (
    SELECT member, first(other ORDER BY starts_with(other, '_:'), other) AS name
    FROM same GROUP BY member)
SELECT DISTINCT coalesce(a.name, s) AS s, p, coalesce(b.name, o) AS o, dt, lang, g
FROM quads LEFT JOIN names a ON a.member = s LEFT JOIN names b ON b.member = if(dt IS NULL, o, NULL)
WHERE p <> '{sql.OWL}sameAs' OR dt IS NOT NULL"""

DESCRIBE_RESOURCES = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT a AS root, a AS s FROM requests WHERE b IS NULL AND c IS NULL
    UNION SELECT root, o FROM members JOIN {sql.LINKS} USING (s) WHERE starts_with(o, '_:'))
SELECT root, {sql.TRIPLE} FROM members JOIN {sql.TRIPLES} USING (s)"""

UNROLL_LISTS = f"""
WITH RECURSIVE single AS (
    FROM {sql.TRIPLES} WHERE p IN ('{sql.RDF}first', '{sql.RDF}rest') AND s <> '{sql.RDF}nil'
    QUALIFY count(*) OVER (PARTITION BY s, p) = 1),
cells AS (
    SELECT s AS cell, f.o, f.dt, f.lang, r.o AS rest FROM single f JOIN single r USING (s)
    WHERE f.p = '{sql.RDF}first' AND r.p = '{sql.RDF}rest' AND r.dt IS NULL),
whole AS (
    SELECT '{sql.RDF}nil' AS head UNION SELECT cell FROM cells JOIN whole ON rest = head),
walk AS (
    SELECT "work", head, 0 AS position, head AS cell
    FROM {sql.select_links("authors", "work", "head")} JOIN whole USING (head)
    UNION ALL SELECT "work", head, position + 1, rest FROM walk JOIN cells USING (cell))
SELECT "work", head, position, o, dt, lang FROM walk JOIN cells USING (cell)"""

RANK_RESOURCES = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT s, o FROM {sql.LINKS}
    WHERE p <> '{sql.RDF}type' AND s <> o),
nodes AS (
    SELECT node, count(s) AS degree, count(*) OVER () AS n
    FROM (SELECT s AS node FROM edges UNION SELECT o FROM edges) LEFT JOIN edges ON s = node
    GROUP BY node),
ranks AS (
    SELECT 0 AS step, *, 1 / n AS rank FROM nodes
    UNION ALL
    SELECT step + 1, node, degree, n,
        0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(degree = 0, rank, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT o AS node, sum(rank / degree) AS inflow FROM ranks JOIN edges ON s = ranks.node
        GROUP BY o) USING (node)
    WHERE step < 20)
SELECT node AS resource, rank FROM ranks WHERE step = 20"""
