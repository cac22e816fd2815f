"""Reference SQL (DuckDB dialect) for the stored-run jobs, used by the tests."""

from __future__ import annotations

_ARGS_CTE = r"""
args AS (SELECT run_id, input_path, n_pages,
           regexp_replace(alpha_arg, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a_t,
           iterations_arg, reducers_arg FROM rank_runs),
parsed AS (SELECT run_id, input_path, n_pages,
           CASE WHEN regexp_full_match(a_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
                THEN TRY_CAST(regexp_replace(a_t, '[fFdD]$', '') AS DOUBLE) END AS alpha,
           CASE WHEN regexp_full_match(iterations_arg, '[+-]?[0-9]+')
                 AND TRY_CAST(iterations_arg AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN TRY_CAST(iterations_arg AS HUGEINT)::INTEGER END AS iterations,
           CASE WHEN regexp_full_match(reducers_arg, '[+-]?[0-9]+')
                 AND TRY_CAST(reducers_arg AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN TRY_CAST(reducers_arg AS HUGEINT)::INTEGER END AS reducers
           FROM args),
validated AS (SELECT run_id, alpha, iterations, reducers, n_pages,
           coalesce(input_path IS NOT NULL AND alpha BETWEEN 0 AND 1 AND iterations >= 1 AND reducers >= 1, false) AS valid
           FROM parsed)"""

# Lines once each, with iteration and fields; '//' splits drop trailing empty pieces.
_STATE_CTE = r"""
dedup AS (SELECT DISTINCT ON (run_id, path, line_no) run_id, path, line_no, value FROM checkpoint_lines),
fields AS (SELECT run_id, path, line_no, value,
           CASE WHEN starts_with(path, 'OUTPUT-1/') THEN 0
                WHEN regexp_matches(path, '^OUTPUT-2/iter(0|[1-9][0-9]*)/')
                THEN TRY_CAST(regexp_extract(path, '^OUTPUT-2/iter(0|[1-9][0-9]*)/', 1) AS INTEGER) END AS iteration,
           CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS title,
           CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) END AS rest
           FROM dedup),
fields2 AS (SELECT *,
           CASE WHEN rest IS NULL THEN NULL WHEN strpos(rest, chr(9)) > 0 THEN substr(rest, 1, strpos(rest, chr(9)) - 1) ELSE rest END AS rank_text,
           CASE WHEN strpos(rest, chr(9)) > 0 THEN substr(rest, strpos(rest, chr(9)) + 1) END AS third
           FROM fields),
state AS (SELECT run_id, path, line_no, iteration, title,
           CASE WHEN regexp_full_match(rank_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rank_text AS DOUBLE) END AS rank,
           coalesce(third, '') <> '' AS has_links,
           string_split(coalesce(third, ''), '//') AS parts
           FROM fields2),
state_lines AS (SELECT run_id, path, line_no, iteration, title, rank, has_links,
           parts[1:coalesce(len(parts) - list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) + 1, 0)] AS links
           FROM state)"""

_STATUS_CTE = r"""
files AS (SELECT DISTINCT run_id, path FROM checkpoint_lines),
iter_files AS (SELECT f.run_id,
           TRY_CAST(regexp_extract(path, '^OUTPUT-2/iter(0|[1-9][0-9]*)/part-r-([0-9]{5})$', 1) AS INTEGER) AS k,
           TRY_CAST(regexp_extract(path, '^OUTPUT-2/iter(0|[1-9][0-9]*)/part-r-([0-9]{5})$', 2) AS INTEGER) AS part,
           v.reducers
           FROM files f JOIN validated v USING (run_id)
           WHERE regexp_matches(path, '^OUTPUT-2/iter(0|[1-9][0-9]*)/part-r-([0-9]{5})$')),
per_k AS (SELECT run_id, k, count(DISTINCT part) AS present, any_value(reducers) AS reducers
           FROM iter_files WHERE k >= 1 AND part < reducers GROUP BY run_id, k),
per_run AS (SELECT run_id, bool_or(path = 'OUTPUT-1/part-r-00000') AS has_parse_output,
           count(*) - count(DISTINCT (path, line_no)) AS duplicate_rows FROM checkpoint_lines GROUP BY run_id),
status AS (SELECT p.run_id, p.has_parse_output,
           CASE WHEN v.reducers IS NOT NULL AND v.iterations IS NOT NULL THEN
             coalesce((SELECT max(k) FROM per_k q WHERE q.run_id = p.run_id AND q.present = q.reducers),
                      CASE WHEN p.has_parse_output THEN 0 END) END::INTEGER AS last_complete,
           CASE WHEN v.reducers IS NOT NULL AND v.iterations IS NOT NULL THEN
             (SELECT max(k) FROM per_k q WHERE q.run_id = p.run_id AND q.present < q.reducers) END::INTEGER AS incomplete,
           v.iterations, v.alpha, v.n_pages, v.valid, p.duplicate_rows
           FROM per_run p LEFT JOIN validated v USING (run_id))"""


def _with(body: str, *ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


# Parsed arguments and validity of every run.
VALIDATE_RUN_ARGUMENTS_SQL = _with("SELECT run_id, alpha, iterations, reducers, valid FROM validated", _ARGS_CTE)

# Stored lines read back.
READ_STATE_SQL = _with(
    "SELECT run_id, path, line_no, iteration, title, rank, has_links, links FROM state_lines", _STATE_CTE
)

# Lines without a rank, or iteration lines without links.
CHECKPOINT_BAD_LINES_SQL = _with(
    """SELECT run_id, path, line_no,
              CASE WHEN rank IS NULL THEN 'no_rank' ELSE 'no_links' END AS reason
       FROM state_lines WHERE rank IS NULL OR (starts_with(path, 'OUTPUT-2/') AND NOT has_links)""",
    _STATE_CTE,
)

# Complete, cut-off and finished iterations per run.
CHECKPOINT_STATUS_SQL = _with(
    """SELECT run_id, has_parse_output, last_complete, incomplete,
              CASE WHEN last_complete IS NULL THEN NULL ELSE last_complete = iterations END AS finished, duplicate_rows
       FROM status""",
    _ARGS_CTE,
    _STATUS_CTE,
)

# Last complete iteration per run, distinct (title, rank) pairs.
ORDER_RANKING_SQL = _with(
    """SELECT DISTINCT s.run_id, s.title, s.rank FROM state_lines s JOIN status t
         ON s.run_id = t.run_id AND s.iteration = t.last_complete WHERE t.last_complete >= 1""",
    _ARGS_CTE,
    _STATE_CTE,
    _STATUS_CTE,
)

# Final state of finished runs.
SORT_RANKING_SQL = _with(
    """SELECT DISTINCT s.run_id, s.title, s.rank FROM state_lines s JOIN status t
         ON s.run_id = t.run_id AND s.iteration = t.last_complete
       WHERE t.last_complete = t.iterations AND s.rank IS NOT NULL""",
    _ARGS_CTE,
    _STATE_CTE,
    _STATUS_CTE,
)

# Lines, total and smallest rank, ranks below alpha/N per complete iteration.
CHECKPOINT_RANK_MASS_SQL = _with(
    """SELECT s.run_id, s.iteration, count(*) AS n_titles, sum(s.rank) AS total_rank,
              min(s.rank) AS min_rank,
              CASE WHEN any_value(v.alpha) IS NOT NULL AND any_value(v.n_pages) IS NOT NULL
                   THEN count(*) FILTER (WHERE s.rank < v.alpha / v.n_pages) END AS below_floor
       FROM state_lines s JOIN per_k k ON s.run_id = k.run_id AND s.iteration = k.k AND k.present = k.reducers
       LEFT JOIN validated v ON v.run_id = s.run_id
       GROUP BY s.run_id, s.iteration""",
    _ARGS_CTE,
    _STATE_CTE,
    _STATUS_CTE,
)

# Stored files with their size, and whether a run's last complete state needs them.
PRUNE_RUN_STATE_SQL = _with(
    """SELECT s.run_id, s.path, count(*) AS n_lines, sum(octet_length(encode(d.value)))::BIGINT AS n_bytes,
              coalesce(any_value(s.iteration) = any_value(t.last_complete), true) AS keep
       FROM state_lines s JOIN dedup d USING (run_id, path, line_no) LEFT JOIN status t ON t.run_id = s.run_id GROUP BY s.run_id, s.path""",
    _ARGS_CTE,
    _STATE_CTE,
    _STATUS_CTE,
)

# One more iteration from the last complete state of unfinished valid runs.
STEP_FROM_CHECKPOINT_SQL = _with(
    """SELECT s.run_id, s.title,
              (1.0::DOUBLE - t.alpha) * coalesce(r.received, 0.0) + t.alpha / t.n_pages AS rank
       FROM start_state s JOIN todo t USING (run_id)
       LEFT JOIN received r ON r.run_id = s.run_id AND r.title = s.title""",
    _ARGS_CTE,
    _STATE_CTE,
    _STATUS_CTE,
    """
todo AS (SELECT run_id, alpha, n_pages, last_complete FROM status
         WHERE valid AND n_pages IS NOT NULL AND last_complete >= 1 AND last_complete < iterations),
start_state AS (SELECT s.run_id, s.title, s.rank, s.links FROM state_lines s JOIN todo t
         ON s.run_id = t.run_id AND s.iteration = t.last_complete),
sent AS (SELECT run_id, unnest(links) AS dst, rank / len(links) AS share FROM start_state WHERE len(links) > 0),
received AS (SELECT run_id, dst AS title, sum(share) AS received FROM sent GROUP BY run_id, dst)""",
)


def resume_run_sql(max_steps: int = 40) -> str:
    """Resumed runs' final ranks, with a chain of ``max_steps`` step CTEs.

    Runs with more steps left than ``max_steps`` are beyond what this SQL can
    state; a run that has done its own steps keeps its ranks in later CTEs.
    """
    steps = [
        """todo AS (SELECT run_id, alpha, n_pages, last_complete AS j, iterations - last_complete AS steps
         FROM status WHERE valid AND n_pages IS NOT NULL AND last_complete IS NOT NULL)""",
        """start_lines AS (SELECT s.run_id, s.title, s.links, s.has_links, t.j = 0 AS from_parse,
         CASE WHEN t.j = 0 THEN 1.0::DOUBLE / t.n_pages ELSE s.rank END AS w
         FROM state_lines s JOIN todo t ON s.run_id = t.run_id AND s.iteration = t.j WHERE t.steps >= 1)""",
        """vk AS (SELECT run_id, title, max(links) AS links FROM start_lines
         WHERE NOT from_parse OR has_links GROUP BY run_id, title)""",
        "ve AS (SELECT run_id, title AS src, unnest(links) AS dst, len(links)::DOUBLE AS deg FROM vk)",
        """recv1 AS (SELECT run_id, dst AS title, sum(share) AS s FROM (
           SELECT run_id, unnest(links) AS dst, w / len(links) AS share FROM start_lines WHERE len(links) > 0
           UNION ALL SELECT run_id, title AS dst, w AS share FROM start_lines WHERE from_parse AND NOT has_links)
         GROUP BY run_id, dst)""",
        """q1 AS MATERIALIZED (SELECT v.run_id, v.title, (1.0::DOUBLE - t.alpha) * coalesce(r.s, 0.0) + t.alpha / t.n_pages AS rank
         FROM vk v JOIN todo t USING (run_id) LEFT JOIN recv1 r USING (run_id, title))""",
    ]
    for k in range(2, max_steps + 1):
        steps.append(
            f"""q{k} AS MATERIALIZED (SELECT v.run_id, v.title,
             CASE WHEN t.steps >= {k} THEN (1.0::DOUBLE - t.alpha) * coalesce(r.s, 0.0) + t.alpha / t.n_pages ELSE p.rank END AS rank
             FROM vk v JOIN todo t USING (run_id) JOIN q{k - 1} p USING (run_id, title)
             LEFT JOIN (SELECT e.run_id, e.dst AS title, sum(p2.rank / e.deg) AS s FROM ve e
                        JOIN q{k - 1} p2 ON p2.run_id = e.run_id AND p2.title = e.src GROUP BY e.run_id, e.dst) r
             USING (run_id, title))"""
        )
    body = f"""SELECT run_id, title, rank FROM q{max_steps}
    UNION ALL
    SELECT DISTINCT s.run_id, s.title, s.rank FROM state_lines s JOIN todo t
      ON s.run_id = t.run_id AND s.iteration = t.j WHERE t.steps = 0"""
    return _with(body, _ARGS_CTE, _STATE_CTE, _STATUS_CTE, ",\n".join(steps))


# Stopped runs finished from their last complete iteration (runs with at most 40 steps left).
RESUME_RUN_SQL = resume_run_sql(40)
