"""Reference SQL (DuckDB dialect) for the dump jobs, used by the tests.

Each constant states in plain SQL what one job returns, over the tables
registered as views under their own names.  DuckDB's regular expressions are
RE2, where ``.`` also matches U+0085, U+2028 and U+2029; the patterns below
exclude those explicitly to match the line parser.
"""

from __future__ import annotations

# Any character but a line terminator, as Java's '.' matches it.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
TITLE_RE = "<title" + _DOT + "*?>(" + _DOT + "*?)</title>"
BODY_RE = "<text" + _DOT + "*?>(" + _DOT + "*?)</text>"
LINK_RE = r"\[\[(.*?)\]\]"

# Lines with title and body, the well-formed flag and the malformed reason.
CLASSIFIED_CTE = f"""
src AS (SELECT line_id, dump_file, byte_offset, loaded_at, value,
               replace(value, chr(9), ' ') AS v FROM wiki_lines),
cls AS (SELECT *, regexp_matches(v, '{TITLE_RE}') AS has_title,
               regexp_matches(v, '{BODY_RE}') AS has_body FROM src),
classified AS (SELECT line_id, dump_file, byte_offset, loaded_at, value,
               CASE WHEN has_title THEN regexp_extract(v, '{TITLE_RE}', 1) END AS title,
               CASE WHEN has_body THEN regexp_extract(v, '{BODY_RE}', 1) END AS body,
               has_title AND has_body AS ok,
               CASE WHEN NOT has_title THEN 'no_title' WHEN NOT has_body THEN 'no_body' END AS reason
               FROM cls),
pages AS (SELECT line_id, title, body FROM classified WHERE ok),
graph AS (SELECT line_id, title, regexp_extract_all(body, '{LINK_RE}', 1) AS links FROM pages)
"""


def rank_ctes(alpha: float, iterations: int, graph: str = "graph") -> str:
    """CTEs r1..rK of the rank update over ``graph(title, links)``."""
    a = repr(float(alpha))
    parts = [
        f"nn AS (SELECT count(*)::DOUBLE AS n FROM {graph})",
        f"kept AS (SELECT title, max(links) AS links FROM {graph} WHERE len(links) > 0 GROUP BY title)",
        "edges AS (SELECT title AS src, unnest(links) AS dst, len(links)::DOUBLE AS deg FROM kept)",
        f"""s1 AS (SELECT dst AS title, sum(share) AS s FROM (
              SELECT unnest(links) AS dst, 1.0::DOUBLE / (SELECT n FROM nn) / len(links) AS share
              FROM {graph} WHERE len(links) > 0
              UNION ALL
              SELECT title AS dst, 1.0::DOUBLE / (SELECT n FROM nn) AS share
              FROM {graph} WHERE len(links) = 0) GROUP BY dst)""",
        f"""r1 AS MATERIALIZED (SELECT k.title, (1.0::DOUBLE - {a}) * coalesce(s.s, 0.0::DOUBLE)
              + {a}::DOUBLE / (SELECT n FROM nn) AS rank FROM kept k LEFT JOIN s1 s USING (title))""",
    ]
    for k in range(2, iterations + 1):
        parts.append(
            f"""r{k} AS MATERIALIZED (SELECT k.title, (1.0::DOUBLE - {a}) * coalesce(s.s, 0.0::DOUBLE)
              + {a}::DOUBLE / (SELECT n FROM nn) AS rank FROM kept k LEFT JOIN (
                SELECT e.dst AS title, sum(r.rank / e.deg) AS s FROM edges e JOIN r{k - 1} r ON r.title = e.src
                GROUP BY e.dst) s USING (title))"""
        )
    return ",\n".join(parts)


# The standard run: rank of every linked page after ten iterations at 0.15.
RANK_PAGES_SQL = f"""
WITH {CLASSIFIED_CTE}, {rank_ctes(0.15, 10)}
SELECT title, rank FROM r10
"""


def _with(body: str, ctes: str = "") -> str:
    extra = f", {ctes}" if ctes else ""
    return f"WITH {CLASSIFIED_CTE}{extra}\n{body}"


# Every line as stored.
READ_DUMP_SQL = "SELECT line_id, dump_file, value FROM wiki_lines"

# Title and body of the well-formed lines.
EXTRACT_PAGES_SQL = _with("SELECT line_id, title, body FROM pages")

# Ordered link list of every well-formed line.
BUILD_LINK_GRAPH_SQL = _with("SELECT line_id, title, links FROM graph")

# Malformed lines and why.
QUARANTINE_MALFORMED_LINES_SQL = _with(
    "SELECT line_id, dump_file, byte_offset, reason FROM classified WHERE NOT ok"
)

# Well-formed and malformed line counts.
COUNT_PAGES_SQL = _with(
    "SELECT count(*) FILTER (WHERE ok) AS n_pages, count(*) FILTER (WHERE NOT ok) AS n_malformed FROM classified"
)

# Graph rows with N on every row.
PARSE_DUMP_SQL = _with("SELECT line_id, title, links, (SELECT count(*) FROM graph) AS n_pages FROM graph")

# One row per link occurrence.
LINK_EDGES_SQL = _with(
    """SELECT line_id, title, (generate_subscripts(links, 1) - 1)::INTEGER AS pos, unnest(links) AS dst,
              len(links)::INTEGER AS out_degree FROM graph WHERE len(links) > 0"""
)

# Link occurrences after joining with '//' and splitting again, trailing empties dropped.
_COMPAT_TARGETS = """joined AS (SELECT line_id, title, links,
                   string_split(array_to_string(list_transform(links, lambda x: x || '//'), ''), '//') AS parts
                   FROM graph WHERE len(links) > 0),
       targets AS (SELECT line_id, title, links,
                   parts[1:coalesce(len(parts) - list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) + 1, 0)] AS t
                   FROM joined)"""
LINK_EDGES_COMPAT_SQL = _with(
    """SELECT line_id, title, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS dst, len(t)::INTEGER AS out_degree
       FROM targets WHERE len(t) > 0""",
    _COMPAT_TARGETS,
)

# Rows that have at least one link.
DROP_DANGLING_SQL = _with("SELECT line_id, title, links FROM graph WHERE len(links) > 0")

# One kept list per title.
COLLAPSE_TITLES_SQL = _with("SELECT title, max(links) AS links, count(*) AS n_rows FROM graph GROUP BY title")

# Titles without any link on any of their rows.
DANGLING_PAGES_SQL = _with(
    "SELECT title, count(*) AS n_rows FROM graph GROUP BY title HAVING max(len(links)) = 0"
)

# Distinct titles per out-degree.
OUT_DEGREE_HISTOGRAM_SQL = _with(
    """SELECT len(l)::INTEGER AS out_degree, count(*) AS n_titles
       FROM (SELECT title, max(links) AS l FROM graph GROUP BY title) GROUP BY 1"""
)

# Titles on several well-formed lines.
DUPLICATE_TITLES_SQL = _with(
    """SELECT p.title, count(*) AS n_lines, count(DISTINCT c.value) AS n_distinct_values,
              count(*) FILTER (WHERE len(g.links) > 0) AS n_with_links
       FROM pages p JOIN classified c USING (line_id) JOIN graph g USING (line_id)
       GROUP BY p.title HAVING count(*) >= 2"""
)

_KEPT = """kept AS (SELECT title, max(links) AS links FROM graph WHERE len(links) > 0 GROUP BY title),
       kept_edges AS (SELECT title, unnest(links) AS dst FROM kept),
       page_titles AS (SELECT DISTINCT title FROM pages)"""

# Per linked page title: occurrences and distinct sources among the kept lists.
IN_DEGREE_SQL = _with(
    """SELECT dst AS title, count(*) AS in_links, count(DISTINCT title) AS in_sources
       FROM kept_edges WHERE dst IN (SELECT title FROM page_titles) GROUP BY dst""",
    _KEPT,
)

# Link texts naming no page.
UNRESOLVED_LINKS_SQL = _with(
    """SELECT dst AS target, count(*) AS occurrences, count(DISTINCT title) AS sources
       FROM kept_edges WHERE dst NOT IN (SELECT title FROM page_titles) GROUP BY dst""",
    _KEPT,
)

# Ranked pages linking to themselves.
SELF_LINKS_SQL = _with("SELECT title, count(*) AS occurrences FROM kept_edges WHERE dst = title GROUP BY title", _KEPT)

# Targets repeated within a kept list.
REPEATED_LINKS_SQL = _with(
    "SELECT title, dst AS target, count(*) AS occurrences FROM kept_edges GROUP BY title, dst HAVING count(*) > 1",
    _KEPT,
)

# Per dump file: arrival, lines, malformed, pages, links, longest line in bytes.
DUMP_FILE_REPORT_SQL = _with(
    """SELECT c.dump_file, timezone('UTC', min(c.loaded_at)) AS loaded_at, count(*) AS n_lines,
              count(*) FILTER (WHERE NOT c.ok) AS n_malformed, count(*) FILTER (WHERE c.ok) AS n_pages,
              coalesce(sum(len(g.links)), 0)::BIGINT AS n_links, max(octet_length(encode(c.value)))::BIGINT AS max_line_bytes
       FROM classified c LEFT JOIN graph g USING (line_id) GROUP BY c.dump_file"""
)

# One-line health summary.
GRAPH_SUMMARY_SQL = _with(
    """SELECT (SELECT count(*) FROM classified) AS n_lines,
              (SELECT count(*) FROM graph) AS n_pages,
              (SELECT count(*) FROM classified WHERE NOT ok) AS n_malformed,
              (SELECT count(DISTINCT title) FROM graph) AS n_titles,
              (SELECT count(*) FROM kept) AS n_ranked,
              (SELECT coalesce(sum(len(links)), 0) FROM graph)::BIGINT AS n_links,
              (SELECT count(*) FROM kept_edges) AS n_kept_links,
              (SELECT count(*) FROM kept_edges WHERE dst IN (SELECT title FROM page_titles)) AS n_resolved,
              (SELECT count(*) FROM kept_edges WHERE dst = title) AS n_self""",
    _KEPT,
)


def _ranked(alpha: float, iterations: int, body: str, ctes: str = "") -> str:
    extra = f", {ctes}" if ctes else ""
    return f"WITH {CLASSIFIED_CTE}, {rank_ctes(alpha, iterations)}{extra}\n{body}"


# Starting rank of every parsed row.
INIT_RANKS_SQL = _with("SELECT line_id, title, 1.0::DOUBLE / (SELECT count(*) FROM graph) AS rank FROM graph")

# First-iteration shares: per link occurrence, or a linkless row's own rank.
SPREAD_RANK_SQL = _ranked(
    0.15,
    1,
    """SELECT unnest(links) AS title, 1.0::DOUBLE / (SELECT n FROM nn) / len(links) AS share
       FROM graph WHERE len(links) > 0
       UNION ALL SELECT title, 1.0::DOUBLE / (SELECT n FROM nn) FROM graph WHERE len(links) = 0""",
)

# First-iteration total per receiving title.
SUM_INBOUND_SQL = _ranked(0.15, 1, "SELECT title, s AS inbound FROM s1")

# Kept lists with their first-iteration totals.
ATTACH_INBOUND_SQL = _ranked(
    0.15, 1, "SELECT k.title, k.links, coalesce(s.s, 0.0) AS inbound FROM kept k LEFT JOIN s1 s USING (title)"
)

# One iteration from the starting state.
RANK_STEP_SQL = _ranked(0.15, 1, "SELECT r.title, r.rank, k.links FROM r1 r JOIN kept k USING (title)")

# State after ten iterations.
COMPUTE_RANKS_SQL = _ranked(
    0.15, 10, "SELECT r.title, r.rank, k.links FROM r10 r JOIN kept k USING (title)"
)
WRITE_STATE_SQL = COMPUTE_RANKS_SQL

# Ranks after every iteration.
RANK_HISTORY_SQL = _ranked(
    0.15,
    10,
    " UNION ALL ".join(f"SELECT {k}::INTEGER AS iteration, title, rank FROM r{k}" for k in range(1, 11)),
)

# The hundred best pages.
TOP_PAGES_SQL = _ranked(
    0.15,
    10,
    """SELECT (row_number() OVER (ORDER BY rank DESC, title))::INTEGER AS position, title, rank
       FROM r10 ORDER BY rank DESC, title LIMIT 100""",
)

# Ranks under five jump factors.
RANK_ALPHA_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_ranked(a, 10, f'SELECT {a}::DOUBLE AS alpha, title, rank FROM r10')})"
    for a in (0.05, 0.15, 0.3, 0.5, 0.85)
)

# Ranked pages with no kept link pointing to them.
PAGES_WITHOUT_INLINKS_SQL = _ranked(
    0.15, 10, "SELECT title, rank FROM r10 WHERE title NOT IN (SELECT dst FROM edges)"
)

# Final rank with out-degree and in-degree.
RANK_WITH_DEGREES_SQL = _ranked(
    0.15,
    10,
    """SELECT r.title, r.rank, len(k.links)::INTEGER AS out_degree,
              coalesce(i.in_links, 0) AS in_links, coalesce(i.in_sources, 0) AS in_sources
       FROM r10 r JOIN kept k USING (title) LEFT JOIN ind i USING (title)""",
    "ind AS (SELECT dst AS title, count(*) AS in_links, count(DISTINCT src) AS in_sources FROM edges GROUP BY dst)",
)

# Ranked pages per power of ten.
RANK_DISTRIBUTION_SQL = _ranked(
    0.15,
    10,
    """SELECT floor(log10(rank))::INTEGER AS bucket, count(*) AS n_titles, sum(rank) AS rank_sum
       FROM r10 GROUP BY 1""",
)

# Total and largest rank per iteration.
RANK_MASS_BY_ITERATION_SQL = _ranked(
    0.15,
    10,
    " UNION ALL ".join(
        f"SELECT {k}::INTEGER AS iteration, count(*) AS n_ranked, sum(rank) AS total_rank, "
        f"max(rank) AS max_rank FROM r{k}"
        for k in range(1, 11)
    ),
)

# Rank movement per iteration (r_0 = 1/N).
RANK_CHANGE_BY_ITERATION_SQL = _ranked(
    0.15,
    10,
    " UNION ALL ".join(
        (
            f"SELECT {k}::INTEGER AS iteration, sum(abs(a.rank - {'b.rank' if k > 1 else '1.0::DOUBLE / (SELECT n FROM nn)'})) AS l1_change, "
            f"max(abs(a.rank - {'b.rank' if k > 1 else '1.0::DOUBLE / (SELECT n FROM nn)'})) AS max_change "
            f"FROM r{k} a" + (f" JOIN r{k - 1} b USING (title)" if k > 1 else "")
        )
        for k in range(1, 11)
    ),
)

# Rank sent per iteration and the part lost outside the ranked set.
LOST_RANK_BY_ITERATION_SQL = _ranked(
    0.15,
    10,
    "SELECT 1::INTEGER AS iteration, 1.0::DOUBLE AS sent, coalesce((SELECT sum(s) FROM s1 WHERE title NOT IN (SELECT title FROM kept)), 0) AS lost"
    + "".join(
        f" UNION ALL SELECT {k}::INTEGER, (SELECT sum(rank) FROM r{k - 1}), "
        f"coalesce((SELECT sum(r.rank / e.deg) FROM edges e JOIN r{k - 1} r ON r.title = e.src "
        f"WHERE e.dst NOT IN (SELECT title FROM kept)), 0)"
        for k in range(2, 11)
    ),
)


def compat_rank_ctes(alpha: float, iterations: int) -> str:
    """CTEs c1..cK of the update with the text-form targets and 32-bit constants.

    ``1 - alpha`` and ``alpha / N`` are computed in FLOAT and widened; a rank of
    exactly 1.0 is read as 1/N before it is sent.
    """
    a = repr(float(alpha))
    oma = f"(1.0::FLOAT - {a}::FLOAT)::DOUBLE"
    jump = f"({a}::FLOAT / (SELECT n FROM nn)::FLOAT)::DOUBLE"
    parts = [
        "nn AS (SELECT count(*) AS n FROM graph)",
        _COMPAT_TARGETS.replace("FROM graph WHERE len(links) > 0", "FROM graph"),
        "kept AS (SELECT title, max(links) AS links FROM graph WHERE len(links) > 0 GROUP BY title)",
        """kept_t AS (SELECT title, string_split(array_to_string(list_transform(links, lambda x: x || '//'), ''), '//') AS parts
                   FROM kept),
        ct AS (SELECT title, parts[1:coalesce(len(parts) - list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) + 1, 0)] AS t
                   FROM kept_t)""",
        "cedges AS (SELECT title AS src, unnest(t) AS dst, len(t)::DOUBLE AS deg FROM ct)",
        """cs1 AS (SELECT dst AS title, sum(share) AS s FROM (
              SELECT unnest(t) AS dst, 1.0::DOUBLE / (SELECT n FROM nn) / len(t) AS share FROM targets WHERE len(t) > 0
              UNION ALL
              SELECT title AS dst, 1.0::DOUBLE / (SELECT n FROM nn) AS share FROM graph WHERE len(links) = 0) GROUP BY dst)""",
        f"""c1 AS MATERIALIZED (SELECT k.title, {oma} * coalesce(s.s, 0.0::DOUBLE) + {jump} AS rank
              FROM kept k LEFT JOIN cs1 s USING (title))""",
    ]
    for k in range(2, iterations + 1):
        sent = "CASE WHEN r.rank = 1.0 THEN 1.0::DOUBLE / (SELECT n FROM nn) ELSE r.rank END"
        parts.append(
            f"""c{k} AS MATERIALIZED (SELECT k.title, {oma} * coalesce(s.s, 0.0::DOUBLE) + {jump} AS rank
              FROM kept k LEFT JOIN (
                SELECT e.dst AS title, sum({sent} / e.deg) AS s FROM cedges e JOIN c{k - 1} r ON r.title = e.src
                GROUP BY e.dst) s USING (title))"""
        )
    return ",\n".join(parts)


# The standard run in compat mode.
RANK_PAGES_COMPAT_SQL = f"""
WITH {CLASSIFIED_CTE}, {compat_rank_ctes(0.15, 10)}
SELECT title, rank FROM c10
"""

# Titles whose default and compat ranks differ by more than 1e-6 relative, or exist in one run only.
COMPAT_DIFFERENCES_SQL = f"""
SELECT title, a.rank, b.rank AS rank_compat
FROM ({_ranked(0.15, 10, "SELECT title, rank FROM r10")}) a
FULL OUTER JOIN (WITH {CLASSIFIED_CTE}, {compat_rank_ctes(0.15, 10)} SELECT title, rank FROM c10) b USING (title)
WHERE a.rank IS NULL OR b.rank IS NULL OR abs(a.rank - b.rank) > 1e-6 * greatest(abs(a.rank), abs(b.rank))
"""

# Unresolved link texts that name a page after removing label and section,
# turning underscores into spaces, trimming spaces and upper-casing an ASCII first letter.
UNRESOLVED_LINK_FIXES_SQL = _with(
    """SELECT target, resolves_to, occurrences, sources FROM (
         SELECT dst AS target, count(*) AS occurrences, count(DISTINCT title) AS sources,
                CASE WHEN regexp_full_match(left(n, 1), '[a-z]') THEN upper(left(n, 1)) ELSE left(n, 1) END || substr(n, 2) AS resolves_to
         FROM (SELECT title, dst, trim(replace(split_part(split_part(dst, '|', 1), '#', 1), '_', ' '), ' ') AS n FROM kept_edges)
         WHERE dst NOT IN (SELECT title FROM page_titles)
         GROUP BY dst, n)
       WHERE resolves_to <> target AND resolves_to IN (SELECT title FROM page_titles)""",
    _KEPT,
)

# Ranked pages and rank mass per namespace.
RANK_BY_NAMESPACE_SQL = _ranked(
    0.15,
    10,
    """SELECT CASE WHEN strpos(title, ':') > 0
                   THEN split_part(title, ':', 1) ELSE '' END AS namespace,
              count(*) AS n_titles, sum(rank) AS rank_sum, max(rank) AS max_rank
       FROM r10 GROUP BY 1""",
)

# The twelve most linked-to ranked pages' part of the rank, per iteration.
HUB_SHARE_BY_ITERATION_SQL = _ranked(
    0.15,
    10,
    " UNION ALL ".join(
        f"""SELECT {k}::INTEGER AS iteration, h AS hub_rank, t AS total_rank, h / t AS hub_share FROM (
        SELECT sum(rank) FILTER (title IN (SELECT k.title FROM kept k LEFT JOIN (SELECT dst, count(*) AS n FROM edges GROUP BY dst) e ON e.dst = k.title
            ORDER BY coalesce(e.n, 0) DESC, k.title LIMIT 12)) AS h, sum(rank) AS t FROM r{k})"""
        for k in range(1, 11)
    ),
)

# What every linking page adds to a page's rank in the last iteration.
RANK_SOURCES_SQL = _ranked(
    0.15,
    10,
    """SELECT e.dst AS title, e.src AS source, 0.85::DOUBLE * any_value(a.rank) * count(*) / any_value(e.deg) AS contribution,
              0.85::DOUBLE * any_value(a.rank) * count(*) / any_value(e.deg) / any_value(b.rank) AS fraction
       FROM edges e JOIN r9 a ON a.title = e.src JOIN r10 b ON b.title = e.dst GROUP BY e.dst, e.src""",
)
