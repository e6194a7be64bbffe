"""DuckDB SQL equivalents of the queries in :mod:`assaynet.queries.preparation`."""

from assaynet.queries.inputs_sql import (
    FEATURE_LIST,
    FEATURES,
    LABEL,
    PARSED_LINES,
    finite,
)

VALIDATE_RAW_FILES = f"""
WITH {PARSED_LINES},
judged AS (
    SELECT file_name, line_id, coalesce(reason, CASE
        WHEN {LABEL} IS NULL THEN 'unmapped'
        WHEN list_count(readings) < 30 THEN 'incomplete' ELSE 'clean' END) AS kind
    FROM parsed
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (kind = 'bad_id') AS n_bad_id,
       count(*) FILTER (kind = 'bad_number') AS n_bad_number,
       count(*) FILTER (kind = 'unmapped') AS n_unmapped,
       count(*) FILTER (kind = 'incomplete') AS n_incomplete,
       count(*) FILTER (kind = 'clean') AS n_clean,
       min(line_id) FILTER (kind <> 'clean') AS first_bad_line_id
FROM judged GROUP BY file_name
"""

TABLE_OVERVIEW = f"""
WITH counted AS (
    SELECT count(*) AS n_rows,
           [count(id), count(diagnosis),
            {", ".join(f"count({finite(name)})" for name in FEATURES)}] AS present
    FROM specimens
)
SELECT unnest(range(32))::INT AS pos, unnest({["id", "diagnosis", *FEATURES]}) AS column_name,
       n_rows, 32 AS n_columns, n_rows - unnest(present) AS n_missing
FROM counted
"""

DROP_IDENTIFIER = f"SELECT {LABEL} AS label, {', '.join(FEATURES)} FROM specimens"

ENCODE_LABEL = f"SELECT row_id, diagnosis, {LABEL} AS label FROM specimens"

ONE_HOT_LABEL = """
SELECT row_id, diagnosis, CASE WHEN diagnosis BETWEEN 0 AND 3
       THEN list_transform(range(4), lambda grade: (grade = diagnosis)::INT) END AS target
FROM graded_samples
"""

CLASS_WEIGHT = """
SELECT row_id, diagnosis, if(diagnosis = 1, 2, 1)::DOUBLE AS weight
FROM prepared_samples WHERE diagnosis IN (0, 1)
"""

UNMAPPED_LABELS = f"""
SELECT diagnosis, count(*) AS n_rows, count(*) / (SELECT count(*) FROM specimens) AS share,
       min(row_id) AS first_row_id
FROM specimens WHERE {LABEL} IS NULL GROUP BY diagnosis
"""

CLASS_DISTRIBUTION = f"""
SELECT grouping(site_id) = 1 AS is_total, site_id, count(*) AS n_rows,
       count(*) FILTER (label = 0) AS n_benign, count(*) FILTER (label = 1) AS n_malignant,
       count(*) - count(label) AS n_unmapped, avg(label) AS malignant_share
FROM (SELECT site_id, {LABEL} AS label FROM specimens) GROUP BY ROLLUP (site_id)
"""

ASSEMBLE_FEATURES = f"""
SELECT row_id, {LABEL} AS label,
       list_transform({FEATURE_LIST}, lambda v: {finite("v")}) AS features,
       (30 - list_count(features))::INT AS n_missing
FROM specimens
"""

MINMAX_FIT = " UNION ALL ".join(
    f"SELECT {pos} AS pos, count(v) AS n_values, min(v) AS lo, max(v) AS hi "
    f"FROM (SELECT {finite(name)} AS v FROM specimens)"
    for pos, name in enumerate(FEATURES)
)

_SCALED = "({0} - min({0}) OVER ()) / coalesce(nullif(max({0}) OVER () - min({0}) OVER (), 0), 1)"

MINMAX_TRANSFORM = f"""
SELECT row_id, {", ".join(f"{_SCALED.format(name)} AS {name}" for name in FEATURES)}
FROM (SELECT row_id, {", ".join(f"{finite(name)} AS {name}" for name in FEATURES)} FROM specimens)
"""

SPLIT_SUMMARY = """
SELECT split, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (diagnosis = 0) AS n_benign, count(*) FILTER (diagnosis = 1) AS n_malignant,
       n_rows - n_benign - n_malignant AS n_other,
       avg(diagnosis) FILTER (diagnosis IN (0, 1)) AS malignant_share
FROM prepared_samples GROUP BY split
"""

WRITE_SPLITS = f"""
WITH cells AS (
    SELECT split, unnest(range(31))::INT AS pos, unnest({["diagnosis", *FEATURES]}) AS column_name,
           unnest([diagnosis::DOUBLE, {", ".join(map(finite, FEATURES))}]) AS v
    FROM prepared_samples
)
SELECT split, pos, column_name, count(*) AS n_rows, count(v) AS n_values, min(v) AS lo,
       max(v) AS hi, sum(v) AS total
FROM cells GROUP BY ALL
"""
