"""Reference SQL (DuckDB dialect) stating what the bar, upload, registry and tracking
queries return, over the tables registered as views under their own names.

The tests run each statement and compare it with the Spark job of the same
name.  Shared steps are common table expressions; ratios are written as
doubles (``0.7::DOUBLE``) because a bare ``0.7`` is a decimal in SQL.
"""

from __future__ import annotations

MERGED_BARS_CTE = """
kept AS (
  SELECT b.ticker, b.bar_date, b.run_id, r.requested_at,
         CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
         CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
         CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
         CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
         CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS adj_close,
         b.volume
  FROM bar_downloads b JOIN download_runs r ON b.run_id = r.run_id
  WHERE r.status = 'success' AND b.ticker = r.ticker
    AND b.bar_date >= r.start_date AND b.bar_date < r.end_date
    AND isodow(b.bar_date) BETWEEN 1 AND 5
),
winner AS (
  SELECT ticker, bar_date, arg_max(run_id, (requested_at, run_id)) AS run_id
  FROM kept GROUP BY ticker, bar_date
),
merged AS (
  SELECT k.ticker, k.bar_date, max(k.open) AS open, max(k.high) AS high, max(k.low) AS low,
         max(k.close) AS close, max(k.adj_close) AS adj_close, max(k.volume) AS volume, k.run_id
  FROM kept k JOIN winner w ON k.ticker = w.ticker AND k.bar_date = w.bar_date AND k.run_id = w.run_id
  GROUP BY k.ticker, k.bar_date, k.run_id
)"""

SPLIT_BARS_CTE = MERGED_BARS_CTE + """,
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS pos,
         count(*) OVER (PARTITION BY ticker) AS n
  FROM merged
),
split_bars AS (
  SELECT *, CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                 WHEN pos < floor(n * 0.8::DOUBLE) THEN 'eval' ELSE 'test' END AS split
  FROM positioned
)"""

FILLED_TRAIN_CTE = SPLIT_BARS_CTE + """,
train_filled AS (
  SELECT ticker, bar_date,
    last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
    last_value(adj_close IGNORE NULLS) OVER w AS adj_close, last_value(volume IGNORE NULLS) OVER w AS volume
  FROM split_bars WHERE split = 'train'
  WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
open_fences AS (
  SELECT ticker, quantile_cont(open, 0.25) AS q1, quantile_cont(open, 0.75) AS q3
  FROM train_filled WHERE open IS NOT NULL GROUP BY ticker
),
train_clean AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.ticker ORDER BY t.bar_date) - 1 AS pos
  FROM train_filled t LEFT JOIN open_fences f ON t.ticker = f.ticker
  WHERE t.open IS NULL OR NOT (t.open < f.q1 - 1.5 * (f.q3 - f.q1) OR t.open > f.q3 + 1.5 * (f.q3 - f.q1))
),
scaler AS (
  SELECT ticker, min(open) AS data_min, max(open) AS data_max FROM train_clean WHERE open IS NOT NULL GROUP BY ticker
),
model_rows AS (
  SELECT ticker, 'train' AS split, pos, bar_date, open AS value FROM train_clean
  UNION ALL
  SELECT ticker, split, row_number() OVER (PARTITION BY ticker, split ORDER BY bar_date) - 1 AS pos, bar_date,
         open AS value
  FROM split_bars WHERE split IN ('eval', 'test')
),
scaled AS (
  SELECT m.ticker, m.split, m.pos, m.bar_date, m.value,
         (m.value - s.data_min) / CASE WHEN s.data_max = s.data_min THEN 1.0 ELSE s.data_max - s.data_min END AS scaled
  FROM model_rows m JOIN scaler s ON m.ticker = s.ticker
)"""


def _unpivot(source: str, ids: str, columns=("open", "high", "low", "close", "adj_close", "volume")) -> str:
    return "\n  UNION ALL\n  ".join(
        f"SELECT {ids}, '{c}' AS \"column\", {c}::DOUBLE AS value FROM {source}" for c in columns)


MERGED_BARS_SQL = f"WITH {MERGED_BARS_CTE}\nSELECT ticker, bar_date, open, high, low, close, adj_close, volume, run_id FROM merged"

SCANNED_PRICES_SQL = f"""WITH {MERGED_BARS_CTE}
SELECT ticker, bar_date, open, high, low, close, adj_close, volume, run_id FROM merged
WHERE ticker IN ('ZENT', 'QLOR') AND bar_date >= DATE '2015-01-01' AND bar_date < DATE '2020-01-01'"""

OPEN_SERIES_SQL = f"WITH {MERGED_BARS_CTE}\nSELECT ticker, bar_date, open AS value FROM merged"

ROW_POSITIONS_SQL = f"WITH {SPLIT_BARS_CTE}\nSELECT ticker, bar_date, pos, n FROM positioned"

CHRONOLOGICAL_SPLITS_SQL = f"WITH {SPLIT_BARS_CTE}\nSELECT ticker, bar_date, pos, split, open AS value FROM split_bars"

FORWARD_FILLED_BARS_SQL = f"""WITH {MERGED_BARS_CTE}
SELECT ticker, bar_date,
  last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
  last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
  last_value(adj_close IGNORE NULLS) OVER w AS adj_close, last_value(volume IGNORE NULLS) OVER w AS volume
FROM merged
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

OPEN_IQR_FENCES_SQL = f"""WITH {MERGED_BARS_CTE},
q AS (SELECT ticker, count(open) AS n_values, quantile_cont(open, 0.25) AS q1, quantile_cont(open, 0.75) AS q3
      FROM merged WHERE open IS NOT NULL GROUP BY ticker)
SELECT ticker, n_values, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q"""


def _sequential_iqr_filter() -> str:
    cols = ["open", "high", "low", "close", "adj_close", "volume"]
    steps = []
    prev = "train_filled"
    for i, c in enumerate(cols):
        steps.append(f"""f{i} AS (SELECT ticker, quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3
           FROM {prev} WHERE {c} IS NOT NULL GROUP BY ticker),
k{i} AS (SELECT p.* FROM {prev} p LEFT JOIN f{i} f ON p.ticker = f.ticker
         WHERE p.{c} IS NULL OR NOT (p.{c} < f.q1 - 1.5 * (f.q3 - f.q1) OR p.{c} > f.q3 + 1.5 * (f.q3 - f.q1)))""")
        prev = f"k{i}"
    return ",\n".join(steps), prev


_IQR_STEPS, _IQR_LAST = _sequential_iqr_filter()
IQR_FILTERED_TRAIN_SQL = f"""WITH {FILLED_TRAIN_CTE},
{_IQR_STEPS}
SELECT ticker, bar_date, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS pos,
       open, high, low, close, adj_close, volume
FROM {_IQR_LAST}"""

TRAINING_SCALER_SQL = f"WITH {FILLED_TRAIN_CTE}\nSELECT ticker, data_min, data_max FROM scaler"

SCALED_SPLITS_SQL = f"WITH {FILLED_TRAIN_CTE}\nSELECT ticker, split, pos, bar_date, scaled FROM scaled"

RESTORED_SPLITS_SQL = f"""WITH {FILLED_TRAIN_CTE}
SELECT c.ticker, c.split, c.pos,
       c.scaled * CASE WHEN s.data_max = s.data_min THEN 1.0 ELSE s.data_max - s.data_min END + s.data_min AS restored
FROM scaled c JOIN scaler s ON c.ticker = s.ticker"""

LAST_VALUE_ERRORS_SQL = f"""WITH {FILLED_TRAIN_CTE},
lagged AS (
  SELECT ticker, split, pos, value, lag(value) OVER (PARTITION BY ticker, split ORDER BY pos) AS last_value
  FROM scaled
)
SELECT ticker, split, count(*) AS n_windows, sqrt(avg((last_value - value) * (last_value - value))) AS rmse
FROM lagged WHERE pos >= 50 AND last_value IS NOT NULL AND value IS NOT NULL
GROUP BY ticker, split"""

WINDOW_MEAN_ERRORS_SQL = f"""WITH {FILLED_TRAIN_CTE},
framed AS (
  SELECT ticker, split, pos, value,
         avg(value) OVER w AS mean_x, count(value) OVER w AS n_x
  FROM scaled
  WINDOW w AS (PARTITION BY ticker, split ORDER BY pos ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, split, count(*) AS n_windows, sqrt(avg((mean_x - value) * (mean_x - value))) AS rmse
FROM framed WHERE pos >= 50 AND n_x = 50 AND value IS NOT NULL
GROUP BY ticker, split"""

NUMERIC_BAR_COLUMNS_SQL = "SELECT run_id, open, high, low, close, adj_close, volume FROM bar_downloads"

MISSING_VALUE_COUNTS_SQL = """WITH per AS (
  SELECT ticker, count(*) AS n_rows,
    count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS open,
    count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS high,
    count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS low,
    count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS close,
    count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS adj_close,
    count(*) FILTER (WHERE volume IS NULL) AS volume
  FROM bar_downloads GROUP BY ticker
), long AS (
  SELECT ticker, 'open' AS "column", open AS n_missing, n_rows FROM per UNION ALL
  SELECT ticker, 'high', high, n_rows FROM per UNION ALL
  SELECT ticker, 'low', low, n_rows FROM per UNION ALL
  SELECT ticker, 'close', close, n_rows FROM per UNION ALL
  SELECT ticker, 'adj_close', adj_close, n_rows FROM per UNION ALL
  SELECT ticker, 'volume', volume, n_rows FROM per
)
SELECT * FROM long WHERE n_missing > 0"""


def _describe_of(source: str) -> str:
    return f"""SELECT ticker, "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM ({_unpivot(source, 'ticker')}) GROUP BY ticker, "column\""""


BAR_COLUMN_PROFILE_SQL = f"WITH {MERGED_BARS_CTE}\n{_describe_of('merged')}"

OPEN_HISTOGRAM_SQL = f"""WITH {MERGED_BARS_CTE},
b AS (SELECT ticker, min(open) AS lo0, max(open) AS hi0 FROM merged WHERE open IS NOT NULL GROUP BY ticker),
r AS (SELECT ticker, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
rw AS (SELECT ticker, lo, (hi - lo) / 30.0 AS w FROM r),
c AS (SELECT m.ticker, least(30, floor((m.open - rw.lo) / rw.w) + 1)::INTEGER AS bin, count(*) AS cnt
      FROM merged m JOIN rw ON m.ticker = rw.ticker WHERE m.open IS NOT NULL GROUP BY 1, 2),
g AS (SELECT ticker, lo, w, unnest(range(1, 31)) AS bin FROM rw)
SELECT g.ticker, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c ON g.ticker = c.ticker AND g.bin = c.bin"""

OPEN_BOX_PLOT_SQL = f"""WITH {MERGED_BARS_CTE},
q AS (SELECT ticker, quantile_cont(open, 0.25) AS q1, quantile_cont(open, 0.5) AS median,
             quantile_cont(open, 0.75) AS q3 FROM merged WHERE open IS NOT NULL GROUP BY ticker),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.ticker, f.q1, f.median, f.q3,
       min(m.open) FILTER (WHERE m.open >= f.lower AND m.open <= f.upper) AS whisker_lo,
       max(m.open) FILTER (WHERE m.open >= f.lower AND m.open <= f.upper) AS whisker_hi,
       count(*) FILTER (WHERE m.open < f.lower OR m.open > f.upper) AS n_fliers
FROM merged m JOIN f ON m.ticker = f.ticker WHERE m.open IS NOT NULL
GROUP BY f.ticker, f.q1, f.median, f.q3"""

PRICE_CHART_POINTS_SQL = f"""WITH {MERGED_BARS_CTE}
SELECT * FROM (
  SELECT ticker, bar_date, 'open' AS metric, open::DOUBLE AS value FROM merged UNION ALL
  SELECT ticker, bar_date, 'close', close::DOUBLE FROM merged UNION ALL
  SELECT ticker, bar_date, 'volume', volume::DOUBLE FROM merged
) WHERE value IS NOT NULL"""

EVAL_OUTLIERS_SQL = f"""WITH {SPLIT_BARS_CTE},
ev AS ({_unpivot("split_bars WHERE split = 'eval'", 'ticker, bar_date')}),
f AS (SELECT ticker, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM ev WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT e.ticker, e."column", e.bar_date, e.value
FROM ev e JOIN f ON e.ticker = f.ticker AND e."column" = f."column"
WHERE e.value < f.q1 - 1.5 * (f.q3 - f.q1) OR e.value > f.q3 + 1.5 * (f.q3 - f.q1)"""

_DRIFT_CTE = f"""{FILLED_TRAIN_CTE},
tp AS ({_describe_of('train_clean')}),
ep AS ({_describe_of("split_bars WHERE split = 'eval'")}),
d AS (SELECT tp.ticker, tp."column", tp.mean AS train_mean, tp.std AS train_std, ep.mean AS eval_mean,
             ep.std AS eval_std FROM tp JOIN ep ON tp.ticker = ep.ticker AND tp."column" = ep."column")"""

MEAN_DRIFT_FLAGS_SQL = f"""WITH {_DRIFT_CTE}
SELECT ticker, "column", train_mean, train_std, eval_mean FROM d
WHERE abs(eval_mean - train_mean) > 3.0 * train_std"""

STD_DRIFT_FLAGS_SQL = f"""WITH {_DRIFT_CTE}
SELECT ticker, "column", train_std, eval_std FROM d
WHERE abs(eval_std - train_std) > 3.0 * train_std"""

DOWNLOAD_SNAPSHOT_ROWS_SQL = """SELECT b.run_id,
  r.ticker || '_stock_data_' || strftime(r.start_date, '%Y-%m-%d') || '_' || strftime(r.end_date, '%Y-%m-%d') || '.csv'
    AS snapshot,
  b.bar_date,
  CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
  CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
  CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
  CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
  CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS adj_close,
  b.volume
FROM bar_downloads b JOIN download_runs r ON b.run_id = r.run_id
WHERE r.status = 'success' AND b.bar_date >= r.start_date AND b.bar_date < r.end_date"""

_PRODUCTION_CTE = """prod AS (
  SELECT ticker, arg_max(model_id, (version, registered_at, model_id)) AS model_id
  FROM model_registry WHERE stage = 'Production' GROUP BY ticker
)"""

_UPLOADS_CTE = """lines AS (SELECT DISTINCT ON (request_id, line_no) * FROM score_uploads),
hdr AS (
  SELECT request_id, line AS header FROM lines WHERE line_no = 1
),
hdr_idx AS (
  SELECT request_id, header,
         list_position(list_transform(string_split(header, ','), lambda s: lower(trim(s))), 'open') AS value_idx
  FROM hdr
)"""

SCORING_INPUT_VALUES_SQL = f"""WITH {_UPLOADS_CTE}
SELECT l.request_id, (l.line_no - 2)::BIGINT AS pos,
  CASE WHEN regexp_matches(trim(string_split(l.line, ',')[h.value_idx]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trim(string_split(l.line, ',')[h.value_idx]) AS DOUBLE) END AS value
FROM lines l JOIN hdr_idx h ON l.request_id = h.request_id
WHERE l.line_no > 1 AND l.file_name LIKE '%.csv' AND coalesce(h.value_idx, 0) > 0"""

UPLOAD_CHECKS_SQL = f"""WITH {_UPLOADS_CTE}, {_PRODUCTION_CTE},
per AS (
  SELECT l.request_id, any_value(l.ticker) FILTER (WHERE l.ticker IS NOT NULL) AS ticker,
         any_value(l.file_name) AS file_name, count(*) FILTER (WHERE l.line_no > 1) AS n_values
  FROM lines l GROUP BY l.request_id
),
j AS (
  SELECT p.*, coalesce(h.value_idx, 0) > 0 AS has_open, pr.model_id IS NOT NULL AS has_model
  FROM per p LEFT JOIN hdr_idx h ON p.request_id = h.request_id LEFT JOIN prod pr ON p.ticker = pr.ticker
),
r AS (
  SELECT request_id, n_values,
    CASE WHEN NOT coalesce(file_name LIKE '%.csv', false) THEN 'not_csv'
         WHEN NOT has_open THEN 'no_open_column'
         WHEN n_values < 51 THEN 'too_short'
         WHEN ticker IS NULL OR NOT has_model THEN 'no_model' END AS reason
  FROM j
)
SELECT request_id, reason IS NULL AS accepted, reason, n_values FROM r"""

CURRENT_MODELS_SQL = """WITH cur AS (
  SELECT ticker, stage, arg_max(model_id, (version, registered_at, model_id)) AS model_id,
         arg_max(version, (version, registered_at, model_id)) AS version, count(*) AS n_registered
  FROM model_registry GROUP BY ticker, stage
),
t AS (SELECT DISTINCT ON (model_id, layer, tensor) * FROM model_tensors),
sizes AS (SELECT model_id, count(*) AS n_tensors, sum(len(weights)) AS n_weights FROM t GROUP BY model_id)
SELECT c.ticker, c.stage, c.model_id, c.version, coalesce(s.n_tensors, 0) AS n_tensors,
       coalesce(s.n_weights, 0) AS n_weights, c.n_registered
FROM cur c LEFT JOIN sizes s ON c.model_id = s.model_id"""

MODEL_SCALERS_SQL = """SELECT model_id, ticker, scaler.data_min AS data_min, scaler.data_max AS data_max,
  CASE WHEN scaler.data_max = scaler.data_min THEN 1.0 ELSE scaler.data_max - scaler.data_min END AS range
FROM model_registry"""

_LATEST_TEXT = "arg_min(value, (-epoch_us(logged_at), value))"

TRIAL_LOSS_CURVES_SQL = f"""WITH m AS (
  SELECT run_id, trial_id, step, name, {_LATEST_TEXT} AS value
  FROM tracking_log
  WHERE kind = 'metric' AND name IN ('loss', 'val_loss') AND trial_id IS NOT NULL AND step IS NOT NULL
  GROUP BY run_id, trial_id, step, name
)
SELECT run_id, trial_id, step,
  max(TRY_CAST(trim(value) AS DOUBLE)) FILTER (WHERE name = 'loss') AS loss,
  max(TRY_CAST(trim(value) AS DOUBLE)) FILTER (WHERE name = 'val_loss') AS val_loss
FROM m GROUP BY run_id, trial_id, step"""

TRACKED_RUN_SUMMARY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM tracking_log),
p AS (
  SELECT run_id, name, {_LATEST_TEXT.replace('value', 'trim(value)')} AS value
  FROM d WHERE kind = 'param' AND trial_id IS NULL AND name IN ('ticker_symbol', 'start_date', 'end_date')
  GROUP BY run_id, name
),
pw AS (
  SELECT run_id, max(value) FILTER (WHERE name = 'ticker_symbol') AS ticker_symbol,
         max(value) FILTER (WHERE name = 'start_date') AS start_date,
         max(value) FILTER (WHERE name = 'end_date') AS end_date
  FROM p GROUP BY run_id
),
s AS (
  SELECT run_id, count(DISTINCT trial_id) AS n_trials,
         count(DISTINCT concat_ws('/', coalesce(trial_id::VARCHAR, 'none'), coalesce(step::VARCHAR, 'none')))
           FILTER (WHERE kind = 'metric') AS n_epochs,
         bool_or(kind = 'param' AND name = 'error') AS has_error,
         min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
  FROM d GROUP BY run_id
)
SELECT s.run_id, pw.ticker_symbol, pw.start_date, pw.end_date, s.n_trials, s.n_epochs, s.has_error,
       s.first_logged_at, s.last_logged_at
FROM s LEFT JOIN pw ON s.run_id = pw.run_id"""

BEST_TRIALS_SQL = f"""WITH c AS ({TRIAL_LOSS_CURVES_SQL}),
final AS (SELECT run_id, trial_id, arg_max(val_loss, step) AS val_loss FROM c GROUP BY run_id, trial_id),
cand AS (SELECT * FROM final WHERE val_loss IS NOT NULL AND NOT isnan(val_loss) AND NOT isinf(val_loss)),
win AS (SELECT run_id, arg_min(trial_id, (val_loss, trial_id)) AS trial_id, min(val_loss) AS val_loss
        FROM cand GROUP BY run_id),
tp AS (
  SELECT run_id, trial_id, name, {_LATEST_TEXT.replace('value', 'trim(value)')} AS value
  FROM tracking_log WHERE kind = 'param' AND trial_id IS NOT NULL
    AND name IN ('units', 'num_layers', 'batch_size', 'dropout_rate', 'learning_rate')
  GROUP BY run_id, trial_id, name
),
tw AS (
  SELECT run_id, trial_id,
    max(TRY_CAST(value AS INTEGER)) FILTER (WHERE name = 'units') AS units,
    max(TRY_CAST(value AS INTEGER)) FILTER (WHERE name = 'num_layers') AS num_layers,
    max(TRY_CAST(value AS DOUBLE)) FILTER (WHERE name = 'dropout_rate') AS dropout_rate,
    max(TRY_CAST(value AS DOUBLE)) FILTER (WHERE name = 'learning_rate') AS learning_rate,
    max(TRY_CAST(value AS INTEGER)) FILTER (WHERE name = 'batch_size') AS batch_size
  FROM tp GROUP BY run_id, trial_id
)
SELECT w.run_id, w.trial_id, w.val_loss, tw.units, tw.num_layers, tw.dropout_rate, tw.learning_rate, tw.batch_size
FROM win w LEFT JOIN tw ON w.run_id = tw.run_id AND w.trial_id = tw.trial_id"""


TRAINING_WINDOWS_SQL = f"""WITH {FILLED_TRAIN_CTE},
framed AS (
  SELECT ticker, split, pos, bar_date, scaled AS y,
         list(scaled) OVER (PARTITION BY ticker, split ORDER BY pos
                            ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS x
  FROM scaled
)
SELECT ticker, split, pos, bar_date, x, y FROM framed WHERE pos >= 50"""

FLATTENED_UPLOAD_VALUES_SQL = f"""WITH {_UPLOADS_CTE},
data AS (
  SELECT l.request_id, l.line_no - 2 AS row_idx, len(string_split(h.header, ',')) AS k,
         string_split(l.line, ',') AS fields
  FROM lines l JOIN hdr h ON l.request_id = h.request_id WHERE l.line_no > 1
),
cells AS (SELECT request_id, row_idx, k, fields, unnest(range(k)) AS i FROM data)
SELECT request_id, (row_idx * k + i)::BIGINT AS pos,
  CASE WHEN regexp_matches(trim(fields[i + 1]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trim(fields[i + 1]) AS DOUBLE) END AS value
FROM cells"""

EARLY_STOPPING_POINTS_SQL = f"""WITH c AS ({TRIAL_LOSS_CURVES_SQL}),
v AS (
  SELECT run_id, trial_id, step, val_loss,
         CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END AS valid,
         row_number() OVER (PARTITION BY run_id, trial_id ORDER BY step) - 1 AS idx
  FROM c
),
b AS (
  SELECT *, min(valid) OVER (PARTITION BY run_id, trial_id ORDER BY step
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM v
),
i AS (SELECT *, coalesce(valid < coalesce(best_before, 'inf'::DOUBLE), false) AS improves FROM b),
l AS (
  SELECT *, max(CASE WHEN improves THEN idx END) OVER (PARTITION BY run_id, trial_id ORDER BY step
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp
  FROM i
),
w AS (SELECT *, CASE WHEN last_imp IS NULL THEN idx + 1 ELSE idx - last_imp END AS wait FROM l),
s AS (
  SELECT run_id, trial_id, count(*) AS n_steps, min(step) FILTER (WHERE wait >= 3) AS stop_step
  FROM w GROUP BY run_id, trial_id
),
best AS (
  SELECT w.run_id, w.trial_id, arg_max(w.step, w.idx) AS best_step, arg_max(w.val_loss, w.idx) AS best_val_loss
  FROM w JOIN s ON w.run_id = s.run_id AND w.trial_id = s.trial_id
  WHERE w.improves AND (s.stop_step IS NULL OR w.step <= s.stop_step)
  GROUP BY w.run_id, w.trial_id
)
SELECT s.run_id, s.trial_id, s.n_steps, s.stop_step::INTEGER AS stop_step, best.best_step::INTEGER AS best_step,
       best.best_val_loss
FROM s LEFT JOIN best ON s.run_id = best.run_id AND s.trial_id = best.trial_id"""

MODEL_ROOTS_SQL = """WITH RECURSIVE links AS (SELECT DISTINCT ON (model_id) model_id, parent_id FROM model_registry),
walk(model_id, cur, depth, seen, stopped) AS (
  SELECT model_id, model_id, 0, [model_id], false FROM links
  UNION ALL
  SELECT w.model_id,
         CASE WHEN l.parent_id IS NULL OR p.model_id IS NULL THEN w.cur ELSE l.parent_id END,
         CASE WHEN l.parent_id IS NULL OR p.model_id IS NULL THEN w.depth ELSE w.depth + 1 END,
         CASE WHEN l.parent_id IS NULL OR p.model_id IS NULL THEN w.seen ELSE list_append(w.seen, l.parent_id) END,
         l.parent_id IS NULL OR p.model_id IS NULL OR list_contains(w.seen, l.parent_id)
  FROM walk w JOIN links l ON l.model_id = w.cur
  LEFT JOIN links p ON p.model_id = l.parent_id
  WHERE NOT w.stopped
)
SELECT model_id, cur AS root_id, depth::INTEGER AS depth FROM walk WHERE stopped"""

EVAL_ANOMALIES_SQL = f"""WITH {_DRIFT_CTE},
ev AS ({_unpivot("split_bars WHERE split = 'eval'", 'ticker, bar_date')}),
f AS (SELECT ticker, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM ev WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT ticker, "column", 'missing_values' AS kind, count(*)::DOUBLE AS observed, NULL::DOUBLE AS expected,
       NULL::VARCHAR AS detail
FROM ev WHERE value IS NULL GROUP BY ticker, "column"
UNION ALL
SELECT e.ticker, e."column", 'outliers', e.value, NULL, strftime(e.bar_date, '%Y-%m-%d')
FROM ev e JOIN f ON e.ticker = f.ticker AND e."column" = f."column"
WHERE e.value < f.q1 - 1.5 * (f.q3 - f.q1) OR e.value > f.q3 + 1.5 * (f.q3 - f.q1)
UNION ALL
SELECT ticker, "column", 'mean_drift', eval_mean, train_mean, NULL FROM d
WHERE abs(eval_mean - train_mean) > 3.0 * train_std
UNION ALL
SELECT ticker, "column", 'std_drift', eval_std, train_std, NULL FROM d
WHERE abs(eval_std - train_std) > 3.0 * train_std"""

_LANDING_LINES_CTE = r"""landing AS (SELECT DISTINCT ON (file_path, arrived_at, line_no) * FROM retrain_landing),
cleaned AS (
  SELECT file_path, arrived_at, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', '') AS text
  FROM landing
),
headers AS (
  SELECT file_path, arrived_at, text AS header_line,
         list_transform(string_split(text, ','), lambda s: trim(s)) AS names
  FROM cleaned WHERE line_no = 1
)"""

FILE_SCHEMAS_SQL = f"""WITH {_LANDING_LINES_CTE},
data AS (
  SELECT c.file_path, c.arrived_at, string_split(c.text, ',') AS fields
  FROM cleaned c JOIN headers h ON c.file_path = h.file_path AND c.arrived_at = h.arrived_at
  WHERE c.line_no > 1 AND trim(c.text) <> '' AND len(string_split(c.text, ',')) = len(h.names)
),
cells AS (
  SELECT file_path, arrived_at, i - 1 AS ordinal, trim(fields[i]) AS field
  FROM (SELECT *, unnest(range(1, len(fields) + 1)) AS i FROM data)
),
stats AS (
  SELECT file_path, arrived_at, ordinal,
    count(*) FILTER (WHERE field IN ('', 'null', 'NaN', 'nan')) AS n_out,
    count(*) FILTER (WHERE field NOT IN ('', 'null', 'NaN', 'nan')) AS n_in,
    count(*) FILTER (WHERE field NOT IN ('', 'null', 'NaN', 'nan') AND NOT regexp_matches(field, '^[+-]?[0-9]+$'))
      AS n_not_int,
    count(*) FILTER (WHERE field NOT IN ('', 'null', 'NaN', 'nan')
                     AND NOT regexp_matches(field, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'))
      AS n_not_num
  FROM cells GROUP BY 1, 2, 3
),
cols AS (
  SELECT file_path, arrived_at, i - 1 AS ordinal, names[i] AS "column"
  FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM headers)
)
SELECT c.file_path, c.arrived_at, c.ordinal::INTEGER AS ordinal, c."column",
  CASE WHEN coalesce(s.n_in, 0) = 0 THEN 'double'
       WHEN s.n_not_int = 0 AND s.n_out = 0 THEN 'bigint'
       WHEN s.n_not_num = 0 THEN 'double' ELSE 'string' END AS type
FROM cols c LEFT JOIN stats s ON c.file_path = s.file_path AND c.arrived_at = s.arrived_at AND c.ordinal = s.ordinal"""

FILE_SCHEMA_MISMATCHES_SQL = f"""WITH st AS ({FILE_SCHEMAS_SQL}),
files AS (SELECT DISTINCT file_path, arrived_at FROM st),
expected AS (
  SELECT * FROM (VALUES ('Date', 'string'), ('Open', 'double'), ('High', 'double'), ('Low', 'double'),
                        ('Close', 'double'), ('Adj Close', 'double'), ('Volume', 'bigint')) AS t("column", expected_type)
),
want AS (SELECT f.file_path, f.arrived_at, e."column", e.expected_type FROM files f, expected e),
j AS (
  SELECT w.*, st.type AS observed_type FROM want w
  LEFT JOIN st ON w.file_path = st.file_path AND w.arrived_at = st.arrived_at AND w."column" = st."column"
)
SELECT file_path, arrived_at, "column",
       CASE WHEN observed_type IS NULL THEN 'missing' ELSE 'type' END AS kind, expected_type, observed_type
FROM j WHERE observed_type IS NULL OR observed_type <> expected_type"""


_NUMBER_RX = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

_GOOD_LANDING_CTE = _LANDING_LINES_CTE + f""",
data AS (
  SELECT c.file_path, c.arrived_at, c.line_no, h.names, string_split(c.text, ',') AS fields
  FROM cleaned c JOIN headers h ON c.file_path = h.file_path AND c.arrived_at = h.arrived_at
  WHERE c.line_no > 1 AND trim(c.text) <> '' AND c.text <> h.header_line
),
cells AS (
  SELECT file_path, arrived_at, line_no, names, fields,
    trim(fields[list_position(names, 'Date')]) AS f_date, trim(fields[list_position(names, 'Open')]) AS f_open,
    trim(fields[list_position(names, 'High')]) AS f_high, trim(fields[list_position(names, 'Low')]) AS f_low,
    trim(fields[list_position(names, 'Close')]) AS f_close,
    trim(fields[list_position(names, 'Adj Close')]) AS f_adj_close,
    trim(fields[list_position(names, 'Volume')]) AS f_volume,
    CASE WHEN coalesce(list_position(names, 'Dividends'), 0) > 0
         THEN trim(fields[list_position(names, 'Dividends')]) END AS f_dividends
  FROM data
  WHERE list_has_all(names, ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'])
    AND len(fields) = len(names)
),
good AS (
  SELECT file_path, arrived_at, line_no::INTEGER AS line_no,
         regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS ticker,
         TRY_STRPTIME(f_date, '%Y-%m-%d')::DATE AS bar_date,
         CASE WHEN lower(f_open) IN ('', 'null', 'nan') THEN NULL ELSE TRY_CAST(f_open AS DOUBLE) END AS open,
         CASE WHEN lower(f_high) IN ('', 'null', 'nan') THEN NULL ELSE TRY_CAST(f_high AS DOUBLE) END AS high,
         CASE WHEN lower(f_low) IN ('', 'null', 'nan') THEN NULL ELSE TRY_CAST(f_low AS DOUBLE) END AS low,
         CASE WHEN lower(f_close) IN ('', 'null', 'nan') THEN NULL ELSE TRY_CAST(f_close AS DOUBLE) END AS close,
         CASE WHEN lower(f_adj_close) IN ('', 'null', 'nan') THEN NULL ELSE TRY_CAST(f_adj_close AS DOUBLE) END
           AS adj_close,
         CASE WHEN lower(f_volume) IN ('', 'null', 'nan') THEN NULL ELSE TRY_CAST(f_volume AS BIGINT) END AS volume,
         CASE WHEN regexp_matches(f_dividends, {_NUMBER_RX}) THEN TRY_CAST(f_dividends AS DOUBLE) END AS dividends
  FROM cells
  WHERE regexp_matches(f_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_STRPTIME(f_date, '%Y-%m-%d') IS NOT NULL
    AND (lower(f_open) IN ('', 'null', 'nan') OR regexp_matches(f_open, {_NUMBER_RX}))
    AND (lower(f_high) IN ('', 'null', 'nan') OR regexp_matches(f_high, {_NUMBER_RX}))
    AND (lower(f_low) IN ('', 'null', 'nan') OR regexp_matches(f_low, {_NUMBER_RX}))
    AND (lower(f_close) IN ('', 'null', 'nan') OR regexp_matches(f_close, {_NUMBER_RX}))
    AND (lower(f_adj_close) IN ('', 'null', 'nan') OR regexp_matches(f_adj_close, {_NUMBER_RX}))
    AND (lower(f_volume) IN ('', 'null', 'nan') OR regexp_matches(f_volume, '^[+-]?[0-9]+$'))
)"""

ALL_DELIVERY_BARS_SQL = f"""WITH {_GOOD_LANDING_CTE}
SELECT file_path, arrived_at, line_no, bar_date, open, high, low, close, adj_close, volume, dividends FROM good"""

GLOB_MATCHED_BARS_SQL = f"""WITH {_GOOD_LANDING_CTE},
newest AS (SELECT file_path, max(arrived_at) AS arrived_at FROM landing GROUP BY file_path)
SELECT g.file_path, g.line_no, g.ticker, g.bar_date, g.open, g.high, g.low, g.close, g.adj_close, g.volume
FROM good g JOIN newest n ON g.file_path = n.file_path AND g.arrived_at = n.arrived_at
WHERE regexp_matches(g.file_path, '^landing/retrain/ZENT/[^/]*\\.csv$')"""

SCORING_WINDOW_INPUTS_SQL = f"""WITH checks AS ({UPLOAD_CHECKS_SQL}),
vals AS ({SCORING_INPUT_VALUES_SQL}),
{_PRODUCTION_CTE},
up AS (SELECT request_id, any_value(ticker) FILTER (WHERE ticker IS NOT NULL) AS ticker
       FROM score_uploads GROUP BY request_id),
sc AS (
  SELECT p.ticker, r.scaler.data_min AS lo, r.scaler.data_max AS hi
  FROM prod p JOIN model_registry r ON p.model_id = r.model_id
),
scaled AS (
  SELECT v.request_id, v.pos,
         (v.value - sc.lo) / CASE WHEN sc.hi = sc.lo THEN 1.0 ELSE sc.hi - sc.lo END AS scaled
  FROM vals v JOIN checks c ON v.request_id = c.request_id AND c.accepted
  JOIN up ON v.request_id = up.request_id JOIN sc ON up.ticker = sc.ticker
),
framed AS (
  SELECT request_id, pos, list(scaled) OVER (PARTITION BY request_id ORDER BY pos
                                             ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS x
  FROM scaled
)
SELECT request_id, pos, x FROM framed WHERE pos >= 50"""


MERGE_DROPS_SQL = """WITH j AS (
  SELECT b.ticker, b.bar_date, r.status, r.ticker AS run_ticker, r.start_date, r.end_date
  FROM bar_downloads b LEFT JOIN download_runs r ON b.run_id = r.run_id
),
reasons AS (
  SELECT CASE WHEN status IS NULL OR status <> 'success' THEN 'failed_run'
              WHEN ticker <> run_ticker THEN 'other_ticker'
              WHEN bar_date < start_date OR bar_date >= end_date THEN 'out_of_range'
              WHEN isodow(bar_date) > 5 THEN 'weekend' END AS reason
  FROM j
)
SELECT reason, count(*) AS count FROM reasons WHERE reason IS NOT NULL GROUP BY reason"""

NULL_WINDOW_COUNTS_SQL = f"""WITH w AS ({TRAINING_WINDOWS_SQL})
SELECT ticker, split, count(*) FILTER (WHERE list_contains(list_transform(x, lambda e: e IS NULL), true)
                                        OR y IS NULL) AS n_null_windows,
       count(*) AS n_windows
FROM w GROUP BY ticker, split"""

QUARANTINED_LINES_SQL = "WITH " + _LANDING_LINES_CTE + f""",
firsts AS (SELECT file_path, min(arrived_at) AS arrived_at FROM landing GROUP BY file_path),
data AS (
  SELECT c.file_path, c.arrived_at, c.line_no, l.line, c.text, h.names, string_split(c.text, ',') AS fields
  FROM cleaned c JOIN firsts f ON c.file_path = f.file_path AND c.arrived_at = f.arrived_at
  JOIN landing l ON l.file_path = c.file_path AND l.arrived_at = c.arrived_at AND l.line_no = c.line_no
  JOIN headers h ON c.file_path = h.file_path AND c.arrived_at = h.arrived_at
  WHERE (c.line_no > 1 AND trim(c.text) <> '' AND c.text <> h.header_line)
     OR NOT list_has_all(h.names, ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'])
),
cells AS (
  SELECT *, trim(fields[list_position(names, 'Date')]) AS f_date,
    [trim(fields[list_position(names, 'Open')]), trim(fields[list_position(names, 'High')]),
     trim(fields[list_position(names, 'Low')]), trim(fields[list_position(names, 'Close')]),
     trim(fields[list_position(names, 'Adj Close')])] AS f_prices,
    trim(fields[list_position(names, 'Volume')]) AS f_volume
  FROM data
),
classified AS (
  SELECT file_path, line_no, line,
    CASE WHEN NOT list_has_all(names, ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']) THEN 'bad_header'
         WHEN len(fields) <> len(names) THEN 'field_count'
         WHEN NOT regexp_matches(f_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              OR TRY_STRPTIME(f_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN NOT list_bool_and(list_transform(f_prices, lambda p:
                  lower(p) IN ('', 'null', 'nan') OR regexp_matches(p, {_NUMBER_RX})))
              OR NOT (lower(f_volume) IN ('', 'null', 'nan') OR TRY_CAST(f_volume AS BIGINT) IS NOT NULL
                      AND regexp_matches(f_volume, '^[+-]?[0-9]+$'))
           THEN 'bad_number' END AS reason
  FROM cells
)
SELECT file_path, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""

SKIPPED_SCORING_WINDOWS_SQL = f"""WITH w AS ({SCORING_WINDOW_INPUTS_SQL})
SELECT request_id, count(*) FILTER (WHERE list_contains(list_transform(x, lambda e: e IS NULL), true)) AS n_skipped,
       count(*) AS n_windows
FROM w GROUP BY request_id"""


RETRAIN_WINDOWS_SQL = f"""WITH {_GOOD_LANDING_CTE},
firsts AS (SELECT file_path, min(arrived_at) AS arrived_at FROM landing GROUP BY file_path),
first_good AS (SELECT g.* FROM good g JOIN firsts f ON g.file_path = f.file_path AND g.arrived_at = f.arrived_at),
ranked AS (
  SELECT ticker, bar_date, open,
         row_number() OVER (PARTITION BY ticker, bar_date ORDER BY arrived_at DESC, line_no DESC) AS rk
  FROM first_good
),
per_day AS (SELECT ticker, bar_date, open FROM ranked WHERE rk = 1),
filled AS (
  SELECT ticker, bar_date, last_value(open IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open
  FROM per_day
),
fences AS (
  SELECT ticker, quantile_cont(open, 0.25) AS q1, quantile_cont(open, 0.75) AS q3
  FROM filled WHERE open IS NOT NULL GROUP BY ticker
),
kept AS (
  SELECT f.ticker, f.bar_date, f.open,
         row_number() OVER (PARTITION BY f.ticker ORDER BY f.bar_date) - 1 AS pos
  FROM filled f LEFT JOIN fences q ON f.ticker = q.ticker
  WHERE f.open IS NULL OR NOT (f.open < q.q1 - 1.5 * (q.q3 - q.q1) OR f.open > q.q3 + 1.5 * (q.q3 - q.q1))
),
{_PRODUCTION_CTE},
sc AS (
  SELECT p.ticker, r.scaler.data_min AS lo, r.scaler.data_max AS hi
  FROM prod p JOIN model_registry r ON p.model_id = r.model_id
),
scaled AS (
  SELECT k.ticker, k.pos, k.bar_date, (k.open - sc.lo) / CASE WHEN sc.hi = sc.lo THEN 1.0 ELSE sc.hi - sc.lo END AS v
  FROM kept k JOIN sc ON k.ticker = sc.ticker
),
framed AS (
  SELECT ticker, pos, bar_date, v AS y,
         list(v) OVER (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS x
  FROM scaled
)
SELECT ticker, pos, bar_date, x, y FROM framed WHERE pos >= 50"""


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query whose result SQL can state."""
    return {
        "merge_bar_downloads": MERGED_BARS_SQL,
        "scan_prices": SCANNED_PRICES_SQL,
        "to_series": OPEN_SERIES_SQL,
        "row_position": ROW_POSITIONS_SQL,
        "chronological_split": CHRONOLOGICAL_SPLITS_SQL,
        "forward_fill": FORWARD_FILLED_BARS_SQL,
        "iqr_fences": OPEN_IQR_FENCES_SQL,
        "iqr_filter": IQR_FILTERED_TRAIN_SQL,
        "minmax_fit": TRAINING_SCALER_SQL,
        "minmax_transform": SCALED_SPLITS_SQL,
        "minmax_inverse": RESTORED_SPLITS_SQL,
        "last_value_baseline": LAST_VALUE_ERRORS_SQL,
        "window_mean_baseline": WINDOW_MEAN_ERRORS_SQL,
        "select_numeric": NUMERIC_BAR_COLUMNS_SQL,
        "missing_counts": MISSING_VALUE_COUNTS_SQL,
        "describe": BAR_COLUMN_PROFILE_SQL,
        "histogram": OPEN_HISTOGRAM_SQL,
        "box_stats": OPEN_BOX_PLOT_SQL,
        "chart_series": PRICE_CHART_POINTS_SQL,
        "list_outliers": EVAL_OUTLIERS_SQL,
        "mean_drift": MEAN_DRIFT_FLAGS_SQL,
        "std_drift": STD_DRIFT_FLAGS_SQL,
        "download_snapshot": DOWNLOAD_SNAPSHOT_ROWS_SQL,
        "scan_scoring_input": SCORING_INPUT_VALUES_SQL,
        "validate_score_uploads": UPLOAD_CHECKS_SQL,
        "model_store": CURRENT_MODELS_SQL,
        "scaler_store": MODEL_SCALERS_SQL,
        "trial_loss_curves": TRIAL_LOSS_CURVES_SQL,
        "run_log": TRACKED_RUN_SUMMARY_SQL,
        "best_trial": BEST_TRIALS_SQL,
        "supervised_windows": TRAINING_WINDOWS_SQL,
        "prepare_training_windows": TRAINING_WINDOWS_SQL,
        "flatten_values": FLATTENED_UPLOAD_VALUES_SQL,
        "early_stopping": EARLY_STOPPING_POINTS_SQL,
        "model_lineage": MODEL_ROOTS_SQL,
        "anomaly_report": EVAL_ANOMALIES_SQL,
        "profile_and_validate": EVAL_ANOMALIES_SQL,
        "schema_table": FILE_SCHEMAS_SQL,
        "schema_mismatches": FILE_SCHEMA_MISMATCHES_SQL,
        "union_batches": ALL_DELIVERY_BARS_SQL,
        "scan_csv_glob": GLOB_MATCHED_BARS_SQL,
        "scoring_windows": SCORING_WINDOW_INPUTS_SQL,
        "merge_drop_counts": MERGE_DROPS_SQL,
        "null_window_counts": NULL_WINDOW_COUNTS_SQL,
        "landing_quarantine": QUARANTINED_LINES_SQL,
        "skipped_scoring_windows": SKIPPED_SCORING_WINDOWS_SQL,
        "retrain_windows": RETRAIN_WINDOWS_SQL,
    }
