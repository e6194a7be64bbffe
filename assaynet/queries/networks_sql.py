"""DuckDB SQL equivalents of the queries in :mod:`assaynet.queries.networks`."""

from assaynet.queries.inputs_sql import (
    UNNEST_THRESHOLDS,
    FEATURE_LIST,
    FORWARD_PASS,
    LOG_LOSS,
    OBJECTIVE,
    clip_probability,
    confusion_counts,
    is_complete,
    prepared_forward_pass_ctes,
)

_LABELLED = "diagnosis IN (0, 1)"

READ_MODEL = """
WITH shapes AS (
    SELECT model_name, layer, max(src) + 1 AS n_in, max(dst) + 1 AS n_out, count(*) AS n_params,
           count(*) FILTER (src >= -1 AND dst >= 0) AS n_cells,
           bool_and(isfinite(value)) AS is_finite,
           row_number() OVER stack - 1 AS expected_layer,
           lag(max(dst) + 1) OVER stack AS expected_in
    FROM model_params GROUP BY model_name, layer
    WINDOW stack AS (PARTITION BY model_name ORDER BY layer)
),
judged AS (
    SELECT model_name, count(*)::INT AS n_layers, sum(n_params)::BIGINT AS n_params,
           arg_min(n_in, layer) || '-' || string_agg(n_out::TEXT, '-' ORDER BY layer) AS sizes,
           CASE WHEN bool_or(layer <> expected_layer OR n_in < 1 OR n_out < 1
                             OR n_cells <> (n_in + 1) * n_out) THEN 'incomplete'
                WHEN bool_or(n_in <> expected_in) THEN 'mismatched'
                WHEN NOT bool_and(is_finite) THEN 'not_finite'
                WHEN arg_max(n_out, layer) = 1 THEN 'single_output' ELSE 'ok' END AS status
    FROM shapes GROUP BY model_name
)
SELECT model_name, n_layers, n_params,
       if(status IN ('incomplete', 'mismatched'), NULL, sizes) AS architecture, status
FROM judged
"""

WRITE_MODEL = """
SELECT * FROM (
    SELECT model_name, if(src = -1, 'bias', 'weight') AS kind, layer, src, dst, value
    FROM model_params
    UNION ALL SELECT model_name, 'lo', -1, pos, -1, lo FROM model_scalers
    UNION ALL SELECT model_name, 'hi', -1, pos, -1, hi FROM model_scalers
) WHERE model_name IN ('compact', 'current', 'candidate')
"""

DENSE_LAYER = f"""
WITH RECURSIVE {prepared_forward_pass_ctes("['current']")},
grid AS (
    SELECT row_id,
           unnest((SELECT list(dst) FROM units WHERE model_name = 'current' AND layer = 0)) AS unit
    FROM prepared_samples
)
SELECT row_id, unit, z[unit + 1] AS z FROM grid LEFT JOIN states ON id = row_id AND layer = 0
"""

_THREE_MODELS = "['compact', 'candidate', 'three_grades']"

NETWORK_SCORE = f"""
WITH RECURSIVE {prepared_forward_pass_ctes(_THREE_MODELS)},
grid AS (
    SELECT model_name, row_id AS id, dst AS class_index
    FROM (SELECT row_id, unnest({_THREE_MODELS}) AS model_name FROM prepared_samples)
    JOIN layers USING (model_name) JOIN units USING (model_name, layer) WHERE is_last
)
SELECT model_name, id AS row_id, class_index, probabilities[class_index + 1] AS probability
FROM grid LEFT JOIN outputs USING (model_name, id)
"""

NETWORK_TRACE = f"""
WITH RECURSIVE {prepared_forward_pass_ctes("['current']", "split = 'valid'")}
SELECT id AS row_id, layer, (generate_subscripts(activation, 1) - 1)::INT AS unit, unnest(z) AS z,
       unnest(activation) AS activation
FROM states
"""

HIDDEN_UNIT_ACTIVITY = f"""
WITH RECURSIVE {prepared_forward_pass_ctes("['candidate']", "split = 'train'")},
firings AS (
    SELECT layer, dst AS unit, activation[dst + 1] AS a
    FROM units JOIN layers USING (model_name, layer) LEFT JOIN states USING (model_name, layer)
    WHERE model_name = 'candidate' AND NOT layers.is_last
)
SELECT layer, unit, count(a) AS n_rows, count(*) FILTER (a > 0) AS n_active,
       avg(a) AS mean_activation, max(a) AS max_activation, n_active = 0 AS is_dead
FROM firings GROUP BY layer, unit
"""


def _gradients_sql(model: str) -> str:
    """Build SQL for each parameter's value and gradient; ``deltas`` performs the backward pass."""
    return f"""
    WITH RECURSIVE {prepared_forward_pass_ctes(f"['{model}']", f"split = 'train' AND {_LABELLED}")},
    fan_outs AS (
        SELECT layer, list(weights ORDER BY src) AS by_source
        FROM (SELECT layer, src, list(value ORDER BY dst) AS weights FROM model_params
              WHERE model_name = '{model}' AND src >= 0 GROUP BY layer, src)
        GROUP BY layer
    ),
    deltas(id, layer, delta) AS (
        SELECT id, layer, list_transform(activation,
                   lambda p, i: if(diagnosis = 1, 2, 1) * (p - (i = diagnosis + 1)::INT))
        FROM states JOIN prepared_samples ON id = row_id WHERE is_last
        UNION ALL
        SELECT s.id, s.layer, list_transform(f.by_source,
                   lambda w, i: if(s.z[i] > 0, list_inner_product(w, d.delta), 0))
        FROM deltas d JOIN fan_outs f ON f.layer = d.layer
        JOIN states s ON s.id = d.id AND s.layer = d.layer - 1 WHERE d.layer > 0
    ),
    sources AS (
        SELECT d.layer, d.delta, unnest(range(-1, len(s.activation))) AS src,
               unnest(list_prepend(1, s.activation)) AS signal
        FROM deltas d JOIN states s ON s.id = d.id AND s.layer = d.layer - 1
    ),
    sums AS (
        SELECT layer, src, dst, sum(signal * part) AS total
        FROM (SELECT layer, src, signal, unnest(range(len(delta))) AS dst, unnest(delta) AS part
              FROM sources)
        GROUP BY layer, src, dst
    )
    SELECT p.layer, p.src, p.dst, p.value, coalesce(total, 0) AS gradient
    FROM model_params p LEFT JOIN sums USING (layer, src, dst) WHERE model_name = '{model}'
    """


NETWORK_GRADIENTS = (
    f"SELECT layer, src, dst, gradient FROM ({_gradients_sql('current')})"
)

GRADIENT_STEP = f"""
SELECT layer, src, dst, value AS old_value, value - 0.001::DOUBLE * gradient AS new_value
FROM ({_gradients_sql("candidate")})
"""

VALIDATE = f"""
WITH RECURSIVE {prepared_forward_pass_ctes("['current']", _LABELLED)}
SELECT split, count(*) AS n_rows, avg(-ln({clip_probability("probabilities[label + 1]")})) AS loss,
       avg(((probabilities[2] > probabilities[1])::INT = label)::INT) AS accuracy
FROM scored GROUP BY split
"""

_BINARY_MODELS = f"""
(SELECT list(model_name) FROM ({READ_MODEL})
 WHERE status = 'ok' AND architecture LIKE '30-%' AND architecture LIKE '%-2')
"""

COMPARE_STORED_MODELS = f"""
WITH RECURSIVE {prepared_forward_pass_ctes(_BINARY_MODELS, f"split = 'valid' AND {_LABELLED}")},
padded AS (
    SELECT model_name, label, score FROM scored
    UNION ALL SELECT unnest({_BINARY_MODELS}), NULL, NULL
),
trials AS (
    SELECT *, {OBJECTIVE} AS objective, max({OBJECTIVE}) OVER (PARTITION BY model_name) AS highest
    FROM (SELECT model_name, pos, threshold, avg({LOG_LOSS}) AS loss,
                 {confusion_counts("threshold")}
          FROM (SELECT *, {UNNEST_THRESHOLDS} FROM padded) GROUP BY ALL)
),
best AS (
    SELECT DISTINCT ON (model_name) * FROM trials
    WHERE if(highest > 0, objective = highest, threshold = 0.5) ORDER BY model_name, pos
)
SELECT model_name, (row_number() OVER (ORDER BY objective DESC, loss, model_name))::INT AS place,
       threshold, objective, loss, tp, fp, fn, tn
FROM best
"""

FEATURE_IMPORTANCE = f"""
WITH RECURSIVE used AS (
    SELECT row_id, split, diagnosis AS label, {FEATURE_LIST} AS readings
    FROM prepared_samples WHERE {_LABELLED} AND {is_complete(FEATURE_LIST)}
),
fills AS (
    SELECT pos::INT AS pos, least(greatest(avg(x), min(x)), max(x)) AS fill_value
    FROM (SELECT unnest(range(30)) AS pos, unnest(readings) AS x FROM used WHERE split = 'train')
    GROUP BY pos
),
inputs AS (
    SELECT 'current' AS model_name, {{'row_id': row_id, 'label': label, 'pos': pos}} AS id,
           list_transform(readings, lambda x, i: if(i = pos + 1, fill_value, x)) AS x
    FROM used, (FROM fills UNION ALL SELECT -1, 0) WHERE split = 'valid'
),
{FORWARD_PASS},
judged AS (
    SELECT unnest(id), score > 0.4::DOUBLE AS positive,
           -ln({clip_probability("probabilities[id.label + 1]")}) AS loss
    FROM outputs
)
SELECT *, row_number() OVER (ORDER BY loss DESC, pos)::INT AS place
FROM (SELECT own.pos, count(*) AS n_rows, fill_value, avg(base.loss) AS base_loss,
             avg(own.loss) AS loss, count(*) FILTER (own.positive != base.positive) AS n_changed,
             count(*) FILTER (own.label = 1 AND base.positive AND NOT own.positive) AS n_new_misses
      FROM judged own JOIN fills USING (pos)
      JOIN judged base ON base.row_id = own.row_id AND base.pos = -1
      GROUP BY own.pos, fill_value)
"""
