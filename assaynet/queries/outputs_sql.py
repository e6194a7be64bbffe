"""DuckDB SQL equivalents of the queries in :mod:`assaynet.queries.outputs`."""

from assaynet.queries.inputs_sql import clip_probability

_SIGMOID = "CASE WHEN NOT isnan(x) THEN exp(least(x, 0)) / (1 + exp(-abs(x))) END"
_RELU = "CASE WHEN NOT isnan(x) THEN greatest(x, 0) END"
_RELU_GRAD = "CASE WHEN NOT isnan(x) THEN (x > 0)::INT END"

_LOGITS = """
(SELECT output_id, (generate_subscripts(logits, 1) - 1)::INT AS pos, unnest(logits) AS x
 FROM class_outputs)
"""

_DECIDED = """
decided AS (
    SELECT output_id, network_id, label, probabilities AS p,
           len(p) > 0 AND len(list_filter(p, lambda v: v BETWEEN 0 AND 1)) = len(p) AS is_sound,
           CASE WHEN NOT is_sound THEN NULL
                WHEN len(p) = 1 THEN (p[1] > 0.5)::INT
                ELSE list_position(p, list_max(p)) - 1 END AS prediction
    FROM class_outputs WHERE probabilities IS NOT NULL
),
judgeable AS (SELECT * FROM decided WHERE is_sound AND label >= 0 AND label < greatest(len(p), 2))
"""


def _elementwise(vector: str, expression: str, name: str) -> str:
    return f"""
    SELECT output_id, list_transform({vector}, lambda x: {expression}) AS {name}
    FROM class_outputs WHERE {vector} IS NOT NULL
    """


SIGMOID = _elementwise("logits", _SIGMOID, "activations")
SIGMOID_GRAD = _elementwise(
    "probabilities", "if(isnan(x), NULL, x * (1 - x))", "gradients"
)
RELU = _elementwise("logits", _RELU, "activations")
RELU_GRAD = _elementwise("logits", _RELU_GRAD, "gradients")
CLIP_PROBABILITY = _elementwise(
    "probabilities", f"if(NOT isnan(x), {clip_probability('x')}, NULL)", "clipped"
)

SIGMOID_WITH_GRAD = f"""
SELECT output_id, pos, {_SIGMOID} AS activation, activation * (1 - activation) AS gradient
FROM {_LOGITS}
"""

RELU_WITH_GRAD = f"""
SELECT output_id, pos, {_RELU} AS activation, {_RELU_GRAD} AS gradient FROM {_LOGITS}
"""

SOFTMAX = f"""
WITH terms AS (
    SELECT output_id, pos, CASE WHEN bool_and(coalesce(isfinite(x), false)) OVER vector
           THEN exp(x - max(x) OVER vector) END AS term
    FROM {_LOGITS} WINDOW vector AS (PARTITION BY output_id)
)
SELECT output_id, pos, term / sum(term) OVER (PARTITION BY output_id) AS probability FROM terms
"""

OUTPUT_ERROR = f"""
WITH {_DECIDED}
SELECT output_id, pos, (pos = label)::INT AS target, if(label = 1, 2, 1)::DOUBLE AS weight,
       {clip_probability("x")} AS clipped, weight * (x - target) AS error
FROM (SELECT output_id, label, (generate_subscripts(p, 1) - 1)::INT AS pos, unnest(p) AS x
      FROM judgeable WHERE len(p) > 1)
"""

ARGMAX_DECISION = f"""
WITH {_DECIDED} SELECT output_id, prediction, prediction = label AS is_correct FROM decided
"""

CATEGORICAL_LOG_LOSS = f"""
WITH {_DECIDED}
SELECT network_id, count(*) AS n_rows,
       avg(-ln(CASE WHEN len(p) > 1 THEN {clip_probability("p[label + 1]")}
                    WHEN label = 1 THEN {clip_probability("p[1]")} ELSE 1 - {clip_probability("p[1]")} END)) AS loss,
       avg((prediction = label)::INT) AS accuracy
FROM judgeable GROUP BY network_id
"""

MULTICLASS_CONFUSION = f"""
WITH {_DECIDED}
SELECT network_id, label, prediction, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY network_id, label) AS share_of_label
FROM judgeable GROUP BY network_id, label, prediction
"""
