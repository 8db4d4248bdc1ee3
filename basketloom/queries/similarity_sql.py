"""DuckDB reference SQL for the similarity queries."""

import keyword

from basketloom.queries.inputs_sql import (
    COMPONENTS,
    python_files_cte,
    similarity_ctes,
    tokenize_sql,
)

_FOLDER_PAIRS = f"""{python_files_cte()}, {similarity_ctes("folder")},
pairs AS (
    SELECT folder, a.doc AS path_a, b.doc AS path_b, coalesce(score, 0) AS score
    FROM docs a JOIN docs b USING (folder)
    LEFT JOIN docs_scores ON path_a = a.doc AND path_b = b.doc
    WHERE a.doc < b.doc)"""

_SHARED_TERMS = f"""
docs AS (SELECT file_path AS doc, file_text AS body FROM submission_files), {similarity_ctes()},
shared AS (
    SELECT request_id, a.term, a.weight * b.weight AS contribution
    FROM comparison_requests
    JOIN docs_weights a ON a.doc = path_a
    JOIN docs_weights b ON b.doc = path_b AND b.term = a.term)"""

_LINES = """
lines AS (
    SELECT file_path, generate_subscripts(parts, 1) AS line_no,
           trim(unnest(parts), ' ' || chr(9) || chr(13)) AS line
    FROM (SELECT *, string_split(coalesce(file_text, ''), chr(10)) AS parts
          FROM submission_files))"""

_CHANGED_FILES = """
changed_files AS (
    SELECT file_path, file_text FROM submission_files ANTI JOIN submission_changes USING (file_path)
    UNION ALL
    SELECT file_path, file_text FROM submission_changes
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT deleted)"""

TEXT_PAIR_SIMILARITY = f"""
WITH counts AS (
    SELECT pair_id, sum(in_a) AS a, sum(1 - in_a) AS b,
           1 + ln(3 / (1 + count(DISTINCT in_a))) AS idf
    FROM (SELECT pair_id, 1 AS in_a, {tokenize_sql("text_a")} AS term FROM text_pairs
          UNION ALL SELECT pair_id, 0, {tokenize_sql("text_b")} FROM text_pairs)
    GROUP BY pair_id, term)
SELECT pair_id,
       if(sum(a * b) > 0,
          sum(a * b * idf * idf) / sqrt(sum(pow(a * idf, 2)) * sum(pow(b * idf, 2))), 0) AS score,
       (count(*) FILTER (a * b > 0))::INT AS shared_terms
FROM text_pairs LEFT JOIN counts USING (pair_id) GROUP BY pair_id"""

FOLDER_SIMILARITY_JOB = f"WITH {_FOLDER_PAIRS} SELECT * FROM pairs"

NEAREST_FILES = f"""
WITH {python_files_cte()}, {similarity_ctes("folder")}
SELECT path_a AS file_path,
       (row_number() OVER (PARTITION BY path_a ORDER BY round(score, 9) DESC, path_b))::INT
       AS rank_no,
       path_b AS neighbour_path, score
FROM (SELECT path_a, path_b, score FROM docs_scores
      UNION ALL SELECT path_b, path_a, score FROM docs_scores)
QUALIFY rank_no <= 3"""

FOLDER_SCORE_OUTLIERS = f"""
WITH {_FOLDER_PAIRS}
SELECT folder, path_a, path_b, score, folder_mean, (score - folder_mean) / deviation AS z_score
FROM pairs
JOIN (SELECT folder, avg(score) AS folder_mean, stddev_pop(score) AS deviation
      FROM pairs GROUP BY folder) USING (folder)
WHERE deviation >= 1e-6 AND z_score >= 3 - 1e-9"""

SIMILARITY_WITHOUT_STARTER_CODE = f"""
WITH {python_files_cte(name="whole")}, {_LINES},
docs AS (
    SELECT folder, doc,
           string_agg(line, chr(10)) FILTER (holders < 4 OR 2 * holders <= files) AS body
    FROM (SELECT folder, doc, line, count(DISTINCT doc) OVER (PARTITION BY folder) AS files,
                 count(DISTINCT doc) OVER (PARTITION BY folder, line) AS holders
          FROM whole JOIN lines USING (file_path))
    GROUP BY folder, doc),
{similarity_ctes("folder")}
SELECT grp AS folder, path_a, path_b, score FROM docs_scores WHERE score >= 0.8"""

REPEAT_MATCH_OWNERS = f"""
WITH {python_files_cte()}, {similarity_ctes("folder")}
SELECT least(a.owner_id, b.owner_id) AS owner_a, greatest(a.owner_id, b.owner_id) AS owner_b,
       count(DISTINCT grp)::INT AS folders, max(score) AS top_score
FROM docs_scores JOIN docs a ON a.doc = path_a JOIN docs b ON b.doc = path_b
WHERE score >= 0.8 AND a.owner_id <> b.owner_id GROUP BY ALL HAVING folders >= 2"""

FILE_TERM_WEIGHTS = f"""
WITH {python_files_cte()}, {similarity_ctes()}
SELECT doc AS file_path, term, occurrences, df, weight FROM docs_weights"""

ARCHIVE_SIMILAR_FILES = f"""
WITH {python_files_cte()}, {similarity_ctes()}
SELECT path_a, path_b, score, a.folder = b.folder AS same_folder
FROM docs_scores JOIN docs a ON a.doc = path_a JOIN docs b ON b.doc = path_b WHERE score >= 0.8"""

_SHAPES = """unnest([array_to_string(body[i:i + 2], chr(10))
                     FOR i IN range(1, least(len(body) + 1, greatest(len(body) - 1, 2)))])"""
_STRING_LITERAL_PATTERN = "|".join(
    rf"{q * 3}(?:[^\\]|\\.)*?{q * 3}|{q}(?:[^{q}\\\n]|\\.)*{q}"
    for q in (r"\x22", r"\x27")
)

RENAMED_COPIES = rf"""
WITH {python_files_cte()}, {similarity_ctes()},
shapes AS (
    SELECT doc, [line FOR line IN string_split(dense, chr(10)) IF line <> ''] AS body
    FROM (SELECT doc, regexp_replace(body, '(?s)({_STRING_LITERAL_PATTERN})|#[^\n]*', '\1', 'g') AS bare,
                 regexp_replace(bare, '(?s){_STRING_LITERAL_PATTERN}', '""', 'g') AS masked,
                 regexp_extract_all(masked, '[\pL\pN_]+|[^ \t\r]') AS tokens,
                 array_to_string([if(regexp_matches(t, '^[\pL_]')
                                     AND t NOT IN {keyword.kwlist}, '_', t)
                                  FOR t IN tokens], '') AS dense
          FROM docs)),
{similarity_ctes(name="shapes", tokens=_SHAPES)}
SELECT path_a, path_b, shapes_scores.score AS shape_score,
       coalesce(docs_scores.score, 0) AS term_score
FROM shapes_scores LEFT JOIN docs_scores USING (path_a, path_b)
WHERE shape_score >= 0.8 AND term_score < 0.8"""

FILE_ORIGINALITY_JOB = f"""
WITH {python_files_cte()}, {_LINES},
own AS (
    SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY line_no) AS place,
           list(line) OVER (PARTITION BY doc ORDER BY line_no
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM (SELECT doc, line_no, line, count(DISTINCT doc) OVER (PARTITION BY folder) AS files,
                 count(DISTINCT doc) OVER (PARTITION BY folder, line) AS holders
          FROM docs JOIN lines USING (file_path))
    WHERE line <> '' AND (holders < 4 OR 2 * holders <= files)),
borrowed AS (
    SELECT DISTINCT doc, source.path AS source, unnest(range(place, place + 5)) AS place
    FROM (SELECT *, first({{'path': doc, 'owner': owner_id}})
                    OVER (PARTITION BY passage ORDER BY modified_at, doc) AS source
          FROM own JOIN docs USING (doc) WHERE len(passage) = 5)
    WHERE doc <> source.path AND NOT coalesce(owner_id = source.owner, false)),
tops AS (
    SELECT doc, source FROM borrowed GROUP BY doc, source
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY count(*) DESC, source) = 1)
SELECT file_path, coalesce(any_value(n), 0)::INT AS line_count,
       count(DISTINCT place)::INT AS borrowed_lines,
       borrowed_lines / greatest(line_count, 1) AS borrowed_share,
       count(DISTINCT borrowed.source)::INT AS sources, any_value(tops.source) AS top_source
FROM docs LEFT JOIN (SELECT doc, count(*) AS n FROM own GROUP BY doc) USING (doc)
LEFT JOIN borrowed USING (doc) LEFT JOIN tops USING (doc) GROUP BY file_path"""

DOCUMENT_SIMILAR_PAIRS = f"""
WITH docs AS (SELECT doc_id AS doc, text AS body FROM documents), {similarity_ctes()}
SELECT path_a AS doc_a, path_b AS doc_b, score FROM docs_scores WHERE score >= 0.8"""

COPY_RINGS = f"""
WITH RECURSIVE {python_files_cte()}, {similarity_ctes()},
links AS MATERIALIZED (
    SELECT unnest([path_a, path_b]) AS a, unnest([path_b, path_a]) AS b
    FROM docs_scores WHERE score >= 0.8),
{COMPONENTS}
SELECT file_path, label AS ring_id, count(*) OVER (PARTITION BY label) AS ring_size,
       first_value(doc) OVER (PARTITION BY label ORDER BY modified_at, doc) AS earliest_path
FROM components JOIN docs ON doc = node"""

REQUESTED_PAIR_SIMILARITY = f"""
WITH {_SHARED_TERMS},
answers AS (
    SELECT request_id, coalesce(sum(contribution), 0) AS score, count(term)::INT AS shared_terms
    FROM comparison_requests LEFT JOIN shared USING (request_id)
    WHERE path_a IN (SELECT doc FROM docs) AND path_b IN (SELECT doc FROM docs)
    GROUP BY request_id)
SELECT request_id, score, shared_terms
FROM comparison_requests LEFT JOIN answers USING (request_id)"""

MATCH_EVIDENCE_TERMS = f"""
WITH {_SHARED_TERMS}
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(contribution, 9) DESC, term))::INT
       AS rank_no,
       term, contribution
FROM shared QUALIFY rank_no <= 5"""

SHARED_PASSAGES = f"""
WITH {_LINES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place
    FROM lines WHERE line <> ''),
equal_lines AS (
    SELECT request_id, a.line_no AS line_a, b.line_no AS line_b, a.place - b.place AS diagonal,
           a.place - row_number() OVER (PARTITION BY request_id, diagonal ORDER BY a.place) AS run
    FROM comparison_requests
    JOIN placed a ON a.file_path = path_a
    JOIN placed b ON b.file_path = path_b AND b.line = a.line
    WHERE path_a <> path_b)
SELECT request_id, min(line_a)::INT AS line_a, min(line_b)::INT AS line_b,
       count(*)::INT AS line_count
FROM equal_lines GROUP BY request_id, diagonal, run HAVING count(*) >= 5"""

TERM_INDEX_UPSERT = f"""
WITH {_CHANGED_FILES}, {python_files_cte("changed_files")}, {similarity_ctes()}
SELECT doc AS file_path, term, occurrences, df FROM docs_counts"""

FOLDER_MATCH_REFRESH = f"""
WITH {python_files_cte()}, {similarity_ctes("folder")},
{_CHANGED_FILES}, {python_files_cte("changed_files", "changed")}, {similarity_ctes("folder", "changed")}
SELECT path_a, path_b, earlier.score AS old_score, later.score AS new_score
FROM (SELECT * FROM docs_scores WHERE score >= 0.8) earlier
FULL JOIN (SELECT * FROM changed_scores WHERE score >= 0.8) later USING (path_a, path_b)"""
