"""Reference SQL (DuckDB dialect) for the whole-run and revision jobs, used by the tests."""

from __future__ import annotations

from linkrank.queries.oracle_sql import CLASSIFIED_CTE, RANK_PAGES_SQL, rank_ctes

# The whole run returns the standard ranking.
RUN_RANKING_SQL = RANK_PAGES_SQL

# The written ranking read back, with line numbers.
WRITE_RANKING_SQL = f"""
SELECT (row_number() OVER (ORDER BY rank DESC, title))::BIGINT AS position, title, rank
FROM ({RANK_PAGES_SQL})
"""

_REVISIONS = rf"""
rev AS (SELECT c.line_id, c.title, timezone('UTC', c.loaded_at) AS loaded_at, g.links,
          CASE WHEN regexp_full_match(regexp_extract(c.value, '<timestamp>(.*?)</timestamp>', 1),
                                      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
               THEN try_strptime(regexp_extract(c.value, '<timestamp>(.*?)</timestamp>', 1), '%Y-%m-%dT%H:%M:%SZ')
          END AS revised_at
        FROM classified c JOIN graph g USING (line_id) WHERE c.ok)"""

# Newest revision per title.
UPSERT_GRAPH_SQL = f"""
WITH {CLASSIFIED_CTE}, {_REVISIONS}
SELECT title, line_id, revised_at, links FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY revised_at IS NOT NULL DESC, revised_at DESC NULLS LAST,
                                                     loaded_at DESC, line_id DESC) AS rn
  FROM rev) WHERE rn = 1
"""

# Lines older than a revision of their title that arrived earlier.
LATE_REVISIONS_SQL = f"""
WITH {CLASSIFIED_CTE}, {_REVISIONS}
SELECT a.line_id, a.title, a.revised_at, max(b.revised_at) AS newest_before
FROM rev a JOIN rev b ON a.title = b.title AND b.loaded_at < a.loaded_at
WHERE a.revised_at IS NOT NULL AND b.revised_at IS NOT NULL
GROUP BY a.line_id, a.title, a.revised_at
HAVING max(b.revised_at) > a.revised_at
"""


def grouped_rank_ctes(alpha: float, iterations: int, graph: str, key: str) -> str:
    """CTEs g1..gK of the update per value of ``key`` over ``graph(key, title, links)``."""
    a = repr(float(alpha))
    parts = [
        f"gn AS (SELECT {key}, count(*)::DOUBLE AS n FROM {graph} GROUP BY {key})",
        f"gkept AS (SELECT {key}, title, max(links) AS links FROM {graph} WHERE len(links) > 0 GROUP BY {key}, title)",
        f"gedges AS (SELECT {key}, title AS src, unnest(links) AS dst, len(links)::DOUBLE AS deg FROM gkept)",
        f"""gs1 AS (SELECT {key}, dst AS title, sum(share) AS s FROM (
              SELECT g.{key}, unnest(links) AS dst, 1.0::DOUBLE / n.n / len(links) AS share
              FROM {graph} g JOIN gn n USING ({key}) WHERE len(links) > 0
              UNION ALL
              SELECT g.{key}, title AS dst, 1.0::DOUBLE / n.n AS share
              FROM {graph} g JOIN gn n USING ({key}) WHERE len(links) = 0) GROUP BY {key}, dst)""",
        f"""g1 AS MATERIALIZED (SELECT k.{key}, k.title, (1.0::DOUBLE - {a}) * coalesce(s.s, 0.0::DOUBLE) + {a}::DOUBLE / n.n AS rank
              FROM gkept k JOIN gn n USING ({key}) LEFT JOIN gs1 s USING ({key}, title))""",
    ]
    for k in range(2, iterations + 1):
        parts.append(
            f"""g{k} AS MATERIALIZED (SELECT k.{key}, k.title, (1.0::DOUBLE - {a}) * coalesce(s.s, 0.0::DOUBLE) + {a}::DOUBLE / n.n AS rank
              FROM gkept k JOIN gn n USING ({key}) LEFT JOIN (
                SELECT e.{key}, e.dst AS title, sum(r.rank / e.deg) AS s FROM gedges e
                JOIN g{k - 1} r ON r.{key} = e.{key} AND r.title = e.src GROUP BY e.{key}, e.dst) s USING ({key}, title))"""
        )
    return ",\n".join(parts)


# Ten leading pages after every arrival, each snapshot ranked on its own.
RANK_AS_OF_ARRIVAL_SQL = f"""
WITH {CLASSIFIED_CTE},
arrivals AS (SELECT DISTINCT timezone('UTC', loaded_at) AS as_of FROM wiki_lines),
snap AS (SELECT a.as_of, g.title, g.links FROM graph g JOIN classified c USING (line_id)
         JOIN arrivals a ON timezone('UTC', c.loaded_at) <= a.as_of),
{grouped_rank_ctes(0.15, 10, "snap", "as_of")}
SELECT as_of, position, title, rank FROM (
  SELECT as_of, title, rank, (row_number() OVER (PARTITION BY as_of ORDER BY rank DESC, title))::INTEGER AS position
  FROM g10) WHERE position <= 10
"""

# Ranks after twenty uninterrupted iterations.
CONTINUE_RANKING_SQL = f"WITH {CLASSIFIED_CTE}, {rank_ctes(0.15, 20)} SELECT title, rank FROM r20"

# Link labels per page title, from the newest revisions.
ANCHOR_TEXTS_SQL = f"""
WITH newest AS MATERIALIZED ({UPSERT_GRAPH_SQL}),
occurrence AS (SELECT title AS source, unnest(links) AS link FROM newest),
named AS (SELECT source, split_part(split_part(link, '|', 1), '#', 1) AS title,
                 CASE WHEN strpos(link, '|') > 0 THEN substr(link, strpos(link, '|') + 1) ELSE link END AS label FROM occurrence)
SELECT title, label, count(*) AS occurrences, count(DISTINCT source) AS sources
FROM named WHERE title <> source AND title IN (SELECT title FROM newest) GROUP BY title, label
"""

# Neighbours and triangles per page title, from the newest revisions.
PAGE_CLUSTERING_SQL = f"""
WITH newest AS MATERIALIZED ({UPSERT_GRAPH_SQL}),
link AS (SELECT DISTINCT title AS a, unnest(links) AS b FROM newest),
near AS MATERIALIZED (SELECT a, b FROM link WHERE a <> b AND b IN (SELECT title FROM newest)
                      UNION SELECT b, a FROM link WHERE a <> b AND b IN (SELECT title FROM newest)),
size AS (SELECT a, count(*) AS n FROM near GROUP BY a),
closed AS (SELECT x.a, count(*) AS t FROM near x JOIN near y ON y.a = x.b JOIN near z ON z.a = y.b AND z.b = x.a WHERE x.b < y.b GROUP BY x.a)
SELECT title, coalesce(n, 0) AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM newest LEFT JOIN size ON size.a = title LEFT JOIN closed ON closed.a = title
"""
