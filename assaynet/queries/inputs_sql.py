"""DuckDB SQL fragments shared across queries."""

from assaynet.sources.tables import feature_names

FEATURES = feature_names()
FEATURE_LIST = f"[{', '.join(FEATURES)}]"

LABEL = "CASE diagnosis WHEN 'B' THEN 0 WHEN 'M' THEN 1 END"

SENSITIVITY = "coalesce(tp / nullif(tp + fn, 0), 0)"
SPECIFICITY = "coalesce(tn / nullif(tn + fp, 0), 0)"
OBJECTIVE = f"0.7::DOUBLE * {SENSITIVITY} + 0.3::DOUBLE * {SPECIFICITY}"
CORRECT_SHARE = "(tp + tn) / nullif(tp + fp + fn + tn, 0)"
RATES = f"""
    {SENSITIVITY} AS sensitivity, {SPECIFICITY} AS specificity,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tn / nullif(tn + fn, 0), 0) AS npv
"""

# SELECT-list fragment that produces one row per default threshold.
UNNEST_THRESHOLDS = """
    unnest([0, 1, 2, 3, 4]) AS pos, unnest([0.3, 0.4, 0.5, 0.6, 0.7]::DOUBLE[]) AS threshold
"""


def finite(value: str) -> str:
    """Return SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def clip_probability(probability: str) -> str:
    """Return SQL that clips a probability away from 0 and 1 to keep the log loss finite."""
    return f"least(greatest({probability}, 1e-15), 1 - 1e-15)"


def is_complete(vector: str) -> str:
    """Return a SQL predicate checking that the vector has exactly one finite value per feature."""
    finite_count = f"len(list_filter({vector}, lambda v: isfinite(v)))"
    return f"(len({vector}) = {len(FEATURES)} AND {finite_count} = {len(FEATURES)})"


def confusion_counts(threshold: str = "0.4::DOUBLE") -> str:
    """Return SQL aggregates that compute tp, fp, fn and tn from ``label`` and ``score``."""
    return f"""
        count(*) FILTER (label = 1 AND score > {threshold}) AS tp,
        count(*) FILTER (label = 0 AND score > {threshold}) AS fp,
        count(*) FILTER (label = 1 AND score <= {threshold}) AS fn,
        count(*) FILTER (label = 0 AND score <= {threshold}) AS tn
    """


LOG_LOSS = f"-ln(CASE label WHEN 1 THEN {clip_probability('score')} WHEN 0 THEN 1 - {clip_probability('score')} END)"

OUTCOME = """
    CASE WHEN label = 1 AND prediction = 0 THEN 'false_negative'
         WHEN label = 0 AND prediction = 1 THEN 'false_positive'
         WHEN label = prediction THEN 'correct' END
"""

# Parses raw_lines into typed fields. ``reason`` is null for a well-formed line.
PARSED_LINES = r"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM raw_lines
),
parsed AS (
    SELECT
        line_id, file_name,
        CASE WHEN regexp_full_match(fields[1], ' *[+-]?\d+ *')
             THEN try_cast(trim(fields[1]) AS BIGINT) END AS id,
        nullif(fields[2], '') AS diagnosis,
        list_transform(fields[3:], lambda f: trim(f, ' ')) AS texts,
        list_transform(texts, lambda t: CASE
            WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS readings,
        CASE WHEN trim(line, ' ') = '' THEN 'blank'
             WHEN len(fields) <> 32 THEN 'wrong_width'
             WHEN id IS NULL THEN 'bad_id'
             WHEN len(list_filter(texts, lambda t: t NOT IN ('', 'NA', 'NaN')))
                  > list_count(readings)
             THEN 'bad_number' END AS reason
    FROM split_lines
)
"""

# Forward pass of ``inputs(model_name, id, x)`` using model_params. ``states`` holds each layer's z
# and activation lists; ``outputs`` holds the class probabilities and score. Requires WITH RECURSIVE.
FORWARD_PASS = """
units AS (
    SELECT model_name, layer, dst,
           any_value(value) FILTER (src = -1) AS bias,
           list(value ORDER BY src) FILTER (src >= 0) AS weights
    FROM model_params GROUP BY model_name, layer, dst
),
layers AS (
    SELECT model_name, layer, list({'bias': bias, 'weights': weights} ORDER BY dst) AS cells,
           layer = max(layer) OVER (PARTITION BY model_name) AS is_last
    FROM units GROUP BY model_name, layer
),
states(model_name, id, layer, is_last, z, activation) AS (
    SELECT model_name, id, -1, false, NULL::DOUBLE[], x FROM inputs
    UNION ALL
    SELECT model_name, id, layer, is_last, z,
           CASE WHEN is_last
                THEN list_transform(z, lambda v: 1 / list_sum(
                         list_transform(z, lambda w: exp(least(w - v, 700)))))
                ELSE list_transform(z, lambda v: greatest(v, 0)) END
    FROM (
        SELECT s.model_name, s.id, l.layer, l.is_last,
               list_transform(l.cells,
                   lambda c: c.bias + list_inner_product(c.weights, s.activation)) AS z
        FROM states s JOIN layers l ON l.model_name = s.model_name AND l.layer = s.layer + 1
    )
),
outputs AS (
    SELECT model_name, id, activation AS probabilities, activation[2] AS score
    FROM states WHERE is_last
)
"""


def prepared_forward_pass_ctes(model_names: str, condition: str = "true") -> str:
    """Build CTEs that score the complete prepared samples with each model, using row_id as id."""
    return f"""
    inputs AS (
        SELECT unnest({model_names}) AS model_name, row_id AS id, {FEATURE_LIST} AS x
        FROM prepared_samples WHERE {is_complete(FEATURE_LIST)} AND {condition}
    ),
    {FORWARD_PASS},
    scored AS (
        SELECT outputs.*, split, diagnosis AS label
        FROM outputs JOIN prepared_samples ON id = row_id
    )
    """


def message_scoring_ctes(model_names: str) -> str:
    """Build CTEs that deduplicate, scale and score complete ``messages``, using message_id as id."""
    return f"""
    messages AS (
        SELECT DISTINCT ON (message_id) * FROM incoming_samples WHERE {is_complete("features")}
    ),
    ranges AS (
        SELECT model_name, list(lo ORDER BY pos) AS lo,
               list(CASE WHEN hi = lo THEN 1 ELSE hi - lo END ORDER BY pos) AS span
        FROM model_scalers GROUP BY model_name
    ),
    inputs AS (
        SELECT model_name, id, list_transform(features, lambda v, i: (v - lo[i]) / span[i]) AS x
        FROM (SELECT unnest({model_names}) AS model_name, message_id AS id, features FROM messages)
        JOIN ranges USING (model_name)
    ),
    {FORWARD_PASS}
    """
