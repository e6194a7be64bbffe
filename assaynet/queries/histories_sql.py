"""DuckDB reference queries for :mod:`assaynet.queries.histories`."""

from assaynet.queries.inputs_sql import finite

_EPOCHS = f"""
distinct_epochs AS (
    SELECT DISTINCT run_id, epoch, {finite("train_loss")} AS train_loss,
           {finite("val_loss")} AS val_loss, {finite("train_acc")} AS train_acc,
           {finite("val_acc")} AS val_acc
    FROM epoch_log
),
curve AS (
    SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier
    FROM distinct_epochs
)
"""


def _limit_or_default(name: str, default: float) -> str:
    return f"if(NOT isnan({name}), {name}, {default})"


def early_stopping_ctes(
    settings_filter: str = "true", patience: str = "coalesce(patience, 5)"
) -> str:
    """Build CTEs for per-epoch early-stopping state (``counters``) and final epochs (``ends``).

    Runs matching ``settings_filter`` use their own settings; the rest use the defaults. The
    counters reset at each epoch with a significant improvement.
    """
    return f"""
    {_EPOCHS},
    kinds AS (
        SELECT *, coalesce(best_earlier, 'inf') - val_loss AS gain,
               least(best_earlier, val_loss) AS best_loss,
               CASE WHEN gain > 0 AND gain > {_limit_or_default("min_improvement", 0.005)}
                    THEN 'significant' WHEN gain > 0 THEN 'tiny' ELSE 'stalled' END AS kind
        FROM curve LEFT JOIN (SELECT * FROM training_runs WHERE {settings_filter}) USING (run_id)
    ),
    stretches AS (
        SELECT *, count(*) FILTER (kind = 'significant') OVER so_far AS stretch,
               count(*) OVER so_far AS epochs_used, count(*) OVER run AS n_epochs,
               min(val_loss) OVER run AS lowest_loss
        FROM kinds
        WINDOW run AS (PARTITION BY run_id), so_far AS (PARTITION BY run_id ORDER BY epoch)
    ),
    counters AS (
        SELECT *, (count(*) FILTER (kind <> 'significant') OVER since)::INT AS patience_counter,
               (count(*) FILTER (kind = 'tiny') OVER since)::INT AS tiny_counter,
               if(stretch > 0, first_value(epoch) OVER since, NULL) AS checkpoint_epoch,
               if(stretch > 0, first_value(val_loss) OVER since, NULL) AS checkpoint_loss
        FROM stretches WINDOW since AS (PARTITION BY run_id, stretch ORDER BY epoch)
    ),
    reasons AS (
        SELECT *, CASE
            WHEN kind = 'significant' THEN NULL
            WHEN kind = 'tiny' AND tiny_counter >= coalesce(max_tiny_improvements, 10) THEN 'tiny'
            WHEN patience_counter >= {patience} THEN 'patience'
            WHEN best_loss < {_limit_or_default("excellence_threshold", 0.15)} THEN 'excellent'
            WHEN epoch >= coalesce(min_epochs, 20)
             AND best_loss < {_limit_or_default("performance_threshold", 0.25)} THEN 'good'
            WHEN epoch >= coalesce(absolute_max_epochs, 80) THEN 'max_epochs'
            WHEN val_loss IS NULL THEN 'invalid' END AS reason
        FROM counters
    ),
    ends AS (
        SELECT DISTINCT ON (run_id) *, if(reason IS NULL, NULL, epoch) AS stop_epoch
        FROM reasons WHERE reason IS NOT NULL OR epochs_used = n_epochs ORDER BY run_id, epoch
    )
    """


LEARNING_CURVE = (
    f"WITH {_EPOCHS} SELECT *, best_earlier - val_loss AS improvement FROM curve"
)

THIN_HISTORY = (
    f"WITH {_EPOCHS} SELECT * FROM distinct_epochs WHERE epoch < 10 OR epoch % 10 = 0"
)

RUN_SUMMARY = f"""
WITH {_EPOCHS}
SELECT run_id, count(*) OVER run AS n_epochs, epoch AS last_epoch, train_loss, val_loss, train_acc,
       val_acc
FROM distinct_epochs WINDOW run AS (PARTITION BY run_id) QUALIFY epoch = max(epoch) OVER run
"""

BEST_RUNS_PER_EXPERIMENT = """
WITH bests AS (
    SELECT DISTINCT ON (run_id) run_id, val_loss AS best_loss, epoch AS best_epoch
    FROM epoch_log WHERE isfinite(val_loss) ORDER BY run_id, val_loss, epoch
)
SELECT run_id, experiment,
       (row_number() OVER (PARTITION BY experiment ORDER BY best_loss, run_id))::INT AS place,
       best_loss, best_epoch,
       coalesce(array_to_string(coalesce(hidden_layers, [32, 16]), ','), '') AS hidden_layers,
       coalesce(learning_rate, 0.001) AS learning_rate, coalesce(class_weight, 2) AS class_weight
FROM bests JOIN training_runs USING (run_id) QUALIFY place <= 3
"""

STOPPING_COUNTERS = f"""
WITH {early_stopping_ctes()}
SELECT run_id, epoch, kind, patience_counter, tiny_counter, best_loss FROM counters
"""

EARLY_STOP_DECISION = f"WITH {early_stopping_ctes()} SELECT run_id, stop_epoch, reason, best_loss FROM ends"

CHECKPOINT_EPOCH = f"""
WITH {early_stopping_ctes()}
SELECT run_id, epoch AS end_epoch, val_loss AS end_loss, checkpoint_epoch, checkpoint_loss FROM ends
"""

PATIENCE_TRADEOFF = " UNION ALL ".join(f"""(
    WITH {early_stopping_ctes("false", str(patience))}
    SELECT {patience} AS patience, count(*) AS n_runs, count(reason) AS n_stopped,
           coalesce(sum(epochs_used), 0)::BIGINT AS epochs_used,
           coalesce(sum(n_epochs - ends.epochs_used), 0)::BIGINT AS epochs_saved,
           avg(checkpoint_loss - lowest_loss) AS mean_regret
    FROM ends
    )""" for patience in (1, 3, 5, 10, 20))
