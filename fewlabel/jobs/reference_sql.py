"""Reference SQL (DuckDB dialect) stating what each job returns.

The text runs over the input tables registered as views under their own
names (``crop_samples``, ``class_probabilities``, ...). It restates each
job's rule as plain SQL so tests can compare the Spark job with an
independent formulation. Shared pieces (the clean-row rule, the seeded hash
order) are common table expressions reused below.
"""

from __future__ import annotations

from fewlabel.schema import FEATURE_COLUMNS

_FEATS = ", ".join(FEATURE_COLUMNS)
_FEATURE_LIST = "[" + ", ".join(f"{c}::DOUBLE" for c in FEATURE_COLUMNS) + "]"
_MISSING = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in FEATURE_COLUMNS)
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

# Newest arrivals per pixel, accepted only when they agree and are valid.
NEWEST_ROWS_CTE = f"""
newest AS (
  SELECT DISTINCT * EXCLUDE (mx) FROM (
    SELECT *, max(ingested_at) OVER (PARTITION BY details_id) AS mx FROM crop_samples
  ) WHERE ingested_at = mx
),
agreed AS (
  SELECT details_id FROM newest GROUP BY details_id HAVING count(*) = 1
),
judged AS (
  SELECT n.*,
         CASE
           WHEN a.details_id IS NULL THEN 'conflict'
           WHEN n.value IS NULL THEN 'no_label'
           WHEN {_TRIM.format('n.details_name')} IS NULL OR {_TRIM.format('n.details_name')} = '' THEN 'no_domain'
           WHEN {_MISSING} THEN 'incomplete'
         END AS reason,
         ({_MISSING}) AS missing_feature
  FROM newest n LEFT JOIN agreed a USING (details_id)
)"""

CLEAN_CTE = NEWEST_ROWS_CTE + f""",
clean AS (
  SELECT details_id, field_id, {_TRIM.format('details_name')} AS domain, value AS label, category,
         {_FEATURE_LIST} AS features, ingested_at
  FROM (SELECT DISTINCT ON (details_id) * FROM judged WHERE reason IS NULL ORDER BY details_id)
),
clean_any_domain AS (
  SELECT details_id, field_id, {_TRIM.format('details_name')} AS domain, value AS label, category,
         {_FEATURE_LIST} AS features, ingested_at
  FROM (SELECT DISTINCT ON (details_id) * FROM judged
        WHERE reason IS NULL OR (reason = 'no_domain' AND NOT missing_feature) ORDER BY details_id)
),
wanted AS (
  SELECT * FROM clean WHERE lower({_TRIM.format('category')}) IN ('soybeans', 'corn', 'alfalfa')
)"""

INGESTED_SAMPLES_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"

RAW_SAMPLES_SQL = f"""SELECT details_id, details_name, value, category, field_id, ingested_at,
       {_FEATURE_LIST} AS features
FROM crop_samples"""

WANTED_CATEGORY_ROWS_SQL = f"""SELECT details_id, category, value FROM crop_samples
WHERE lower({_TRIM.format('category')}) IN ('soybeans', 'corn', 'alfalfa')"""

COMPLETE_ROWS_SQL = f"SELECT details_id, ingested_at FROM crop_samples WHERE NOT ({_MISSING})"

FLOAT_FEATURES_SQL = (
    "SELECT details_id, ingested_at, ["
    + ", ".join(f"{c}::FLOAT" for c in FEATURE_COLUMNS)
    + "] AS features FROM crop_samples"
)

REMAINING_COLUMNS_SQL = "SELECT * EXCLUDE (category, cropland, coi) FROM crop_samples"

FEATURE_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan({c})) AS n_nan, count(*) FILTER (WHERE isinf({c})) AS n_infinite
FROM crop_samples"""
    for c in FEATURE_COLUMNS
)

ASSEMBLED_FEATURES_SQL = f"WITH {CLEAN_CTE}\nSELECT details_id AS id, domain, label, features FROM clean"

PROJECTED_FEATURES_SQL = f"""WITH {CLEAN_CTE}
SELECT details_id AS id, [features[1], features[6], features[13], features[35]] AS features FROM clean"""

TARGET_ROWS_SQL = f"WITH {CLEAN_CTE}\nSELECT details_id, domain, label FROM clean WHERE lower(domain) = 'nebraska'"

OTHER_DOMAIN_POOL_SQL = f"""WITH {CLEAN_CTE}
SELECT details_id, domain, label FROM clean_any_domain
WHERE lower({_TRIM.format('category')}) IN ('soybeans', 'corn', 'alfalfa')
  AND (domain IS NULL OR lower(domain) <> 'nebraska')"""

SINGLE_DOMAIN_POOL_SQL = f"""WITH {CLEAN_CTE}
SELECT details_id, domain, label FROM wanted WHERE lower(domain) = 'south dakota'"""

DOMAIN_CLASS_COUNTS_SQL = f"""WITH {CLEAN_CTE},
spellings AS (SELECT lower(domain) AS k, domain AS s, count(*) AS n FROM clean GROUP BY 1, 2),
canon AS (SELECT DISTINCT ON (k) k, s FROM spellings ORDER BY k, n DESC, s)
SELECT c.s AS domain, label, count(*) AS n_rows, count(DISTINCT field_id) AS n_fields
FROM clean JOIN canon c ON lower(clean.domain) = c.k GROUP BY c.s, label"""

SELECTED_BY_IDS_SQL = f"""WITH {CLEAN_CTE}
SELECT details_id, domain, label FROM clean
WHERE details_id IN (SELECT sample_id FROM test_predictions)"""

POOL_WITHOUT_ACQUIRED_SQL = f"""WITH {CLEAN_CTE}
SELECT details_id FROM clean_any_domain
WHERE lower({_TRIM.format('category')}) IN ('soybeans', 'corn', 'alfalfa')
  AND (domain IS NULL OR lower(domain) <> 'nebraska')
  AND details_id NOT IN (SELECT sample_id FROM test_predictions)"""

SPLIT_CAPACITY_SQL = f"""WITH {CLEAN_CTE},
counts AS (SELECT lower(domain) AS t, count(*) AS n FROM wanted GROUP BY 1)
SELECT run_id, coalesce(n, 0) AS available,
       (test_size + train_size + population_size)::BIGINT AS required,
       coalesce(n, 0) >= test_size + train_size + population_size AS fits
FROM experiment_runs r LEFT JOIN counts c ON lower({_TRIM.format('r.target_domain')}) = c.t"""

QUARANTINE_REPORT_SQL = f"""WITH {NEWEST_ROWS_CTE},
rejected AS (
  SELECT DISTINCT ON (details_id) details_id, reason, {_TRIM.format('details_name')} AS domain
  FROM judged WHERE reason IS NOT NULL
  ORDER BY details_id, details_name DESC NULLS LAST
),
ids AS (SELECT {_TRIM.format('details_name')} AS domain, count(DISTINCT details_id) AS n FROM crop_samples GROUP BY 1)
SELECT reason, r.domain, count(*) AS n_ids, count(*) / any_value(ids.n) AS share
FROM rejected r LEFT JOIN ids ON r.domain IS NOT DISTINCT FROM ids.domain
GROUP BY reason, r.domain"""

# ----------------------------------------------------------- uncertainty
_PLOGP = "list_sum(list_transform({0}, lambda x: CASE WHEN x > 0 THEN x * ln(x) ELSE 0 END))"
_EDI = (
    "CASE WHEN probs IS NULL THEN NULL WHEN list_max(probs) = 1 THEN 'inf'::DOUBLE "
    "ELSE ln(list_max(probs)) - coalesce(" + _PLOGP.format("list_sort(probs)[1:len(probs) - 1]")
    + ", 0) / (1 - list_max(probs)) END"
)
_CONF = f"CASE WHEN probs IS NULL THEN NULL ELSE 1 / (1 + (len(probs) - 1) * exp(-({_EDI}))) END"

EDI_SQL = f"SELECT prob_id, {_EDI} AS edi FROM class_probabilities"
ERP_CONFIDENCE_SQL = f"SELECT prob_id, {_CONF} AS erp_confidence FROM class_probabilities"
ERP_UNCERTAINTY_SQL = f"SELECT prob_id, 1 - {_CONF} AS erp_uncertainty FROM class_probabilities"
ENTROPY_SQL = (
    "SELECT prob_id, CASE WHEN probs IS NULL THEN NULL ELSE 0.0 - "
    + _PLOGP.format("probs")
    + " + 0.0 END AS entropy FROM class_probabilities"
)

_DISTINCT_PROBS = "(SELECT DISTINCT ON (prob_id) * FROM class_probabilities ORDER BY prob_id)"

TOP_UNCERTAIN_SQL = f"""WITH scored AS (
  SELECT run_id, step, prob_id, sample_id,
         CASE WHEN isnan(1 - {_CONF}) THEN -0.1 ELSE coalesce(1 - {_CONF}, -0.1) END AS score
  FROM {_DISTINCT_PROBS}
)
SELECT run_id, step, rank::INTEGER AS rank, prob_id, sample_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY score DESC, sample_id, prob_id) AS rank FROM scored
) WHERE rank <= 20"""

MARGIN_TOP_SQL = f"""WITH scored AS (
  SELECT run_id, step, prob_id, sample_id,
         1 - (list_sort(probs, 'DESC')[1] - list_sort(probs, 'DESC')[2]) AS score
  FROM {_DISTINCT_PROBS} WHERE probs IS NOT NULL
)
SELECT run_id, step, rank::INTEGER AS rank, prob_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY score DESC, sample_id, prob_id) AS rank FROM scored
) WHERE rank <= 10"""

UNCERTAINTY_BY_RUN_STEP_SQL = f"""SELECT run_id, step, count(*) AS n_rows, avg(1 - {_CONF}) AS mean_uncertainty,
       max(1 - {_CONF}) AS max_uncertainty
FROM {_DISTINCT_PROBS} WHERE probs IS NOT NULL GROUP BY run_id, step"""

# --------------------------------------------------------------- metrics
ACCURACY_SQL = """SELECT run_id, step, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM test_predictions GROUP BY run_id, step"""

_F1_CTE = """kept AS (SELECT * FROM test_predictions WHERE prediction IS NOT NULL),
classes AS (SELECT run_id, step, label AS cls FROM kept UNION SELECT run_id, step, prediction FROM kept),
per_class AS (
  SELECT c.run_id, c.step, c.cls,
         count(*) FILTER (WHERE k.label = c.cls AND k.prediction = c.cls) AS tp,
         count(*) FILTER (WHERE k.label <> c.cls AND k.prediction = c.cls) AS fp,
         count(*) FILTER (WHERE k.label = c.cls AND k.prediction <> c.cls) AS fn
  FROM classes c JOIN kept k ON k.run_id = c.run_id AND k.step = c.step
  GROUP BY c.run_id, c.step, c.cls
),
f1 AS (
  SELECT run_id, step, avg(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END) AS macro_f1
  FROM per_class GROUP BY run_id, step
)"""

MACRO_F1_SQL = f"WITH {_F1_CTE}\nSELECT run_id, step, macro_f1 FROM f1"

METRICS_BY_RUN_STEP_SQL = f"""WITH {_F1_CTE},
acc AS (
  SELECT run_id, step, count(*) AS n_rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM test_predictions GROUP BY run_id, step
)
SELECT a.run_id, a.step, n_rows, accuracy, macro_f1 FROM acc a LEFT JOIN f1 USING (run_id, step)"""

CUSTOM_METRICS_SQL = f"""WITH {_F1_CTE}
SELECT run_id, step, 'accuracy' AS metric, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS score
FROM test_predictions GROUP BY run_id, step
UNION ALL SELECT run_id, step, 'macro_f1', macro_f1 FROM f1
UNION ALL SELECT run_id, step, 'error_count',
  count(*) FILTER (WHERE prediction IS NULL OR prediction <> label)::DOUBLE
FROM test_predictions GROUP BY run_id, step"""

CURVE_SUMMARY_SQL = f"""WITH {_F1_CTE},
m AS (SELECT run_id, step, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM test_predictions GROUP BY run_id, step),
ends AS (SELECT run_id, min(step) AS first_step, max(step) AS last_step FROM m GROUP BY run_id),
best AS (SELECT DISTINCT ON (run_id) run_id, step AS best_step FROM m ORDER BY run_id, accuracy DESC, step)
SELECT e.run_id, first_step, last_step, f.accuracy AS first_accuracy, l.accuracy AS last_accuracy, best_step,
       l.accuracy - f.accuracy AS gain
FROM ends e JOIN m f ON f.run_id = e.run_id AND f.step = e.first_step
JOIN m l ON l.run_id = e.run_id AND l.step = e.last_step JOIN best b ON b.run_id = e.run_id"""

# ---------------------------------------------------------------- search
_PROBES = """probes AS (
  SELECT details_id AS probe_id, features FROM clean
  WHERE lower(domain) = 'nebraska' AND details_id IN (SELECT sample_id FROM class_probabilities)
),
pool AS (
  SELECT details_id AS id, features FROM clean_any_domain
  WHERE lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) IN ('soybeans', 'corn', 'alfalfa')
    AND (domain IS NULL OR lower(domain) <> 'nebraska')
)"""


def _nearest_sql(distance: str) -> str:
    return f"""WITH {CLEAN_CTE},
{_PROBES},
pairs AS (SELECT probe_id, id, {distance} AS distance FROM probes, pool)
SELECT DISTINCT ON (probe_id) probe_id, id AS source_id, distance FROM pairs
ORDER BY probe_id, distance ASC, id"""


NEAREST_L2_SQL = _nearest_sql(
    "sqrt(list_sum(list_transform(list_zip(probes.features, pool.features), lambda t: (t[1] - t[2]) * (t[1] - t[2]))))"
)
NEAREST_MANHATTAN_SQL = _nearest_sql(
    "list_sum(list_transform(list_zip(probes.features, pool.features), lambda t: abs(t[1] - t[2])))"
)
NEAREST_COSINE_SQL = _nearest_sql(
    "1 - CASE WHEN sqrt(list_sum(list_transform(probes.features, lambda x: x * x)))"
    " * sqrt(list_sum(list_transform(pool.features, lambda x: x * x))) = 0 THEN 0"
    " ELSE abs(list_sum(list_transform(list_zip(probes.features, pool.features), lambda t: t[1] * t[2]))"
    " / (sqrt(list_sum(list_transform(probes.features, lambda x: x * x)))"
    " * sqrt(list_sum(list_transform(pool.features, lambda x: x * x))))) END"
)
NEAREST_CHEBYSHEV_SQL = _nearest_sql(
    "list_max(list_transform(list_zip(probes.features, pool.features), lambda t: abs(t[1] - t[2])))"
)


SETTINGS_CURVES_SQL = f"""
SELECT target_domain,
       CASE WHEN pool_source IN ('target_to_target', 'target_2_target') THEN 't2t' ELSE pool_source END AS pool,
       lower(uncertainty) AS uncertainty, distance, step, count(*) AS n_runs, avg(accuracy) AS mean_accuracy,
       CASE WHEN count(*) > 1 THEN stddev_samp(accuracy) END AS sd_accuracy, avg(macro_f1) AS mean_macro_f1
FROM ({METRICS_BY_RUN_STEP_SQL}) JOIN experiment_runs USING (run_id) GROUP BY ALL
"""


# Quoted fields may hold commas, so they are blanked before a line is split.
EXPERIMENT_FILES_SQL = r"""
WITH entries AS (
    SELECT 'a' || file_id AS file, file_name FROM role_files UNION ALL SELECT 'b' || file_id, file_name FROM study_files
), files AS (
    SELECT file, replace(m.domain, '_', '') AS domain, m.role AS role, m.k::INT AS n_features, m.i::INT AS iteration
    FROM (SELECT file, regexp_extract(lower(file_name), '^usa_(.+)_(sparse|test|population|train)_feature(\d+)_iter(\d+)_unit\.csv$',
                                      ['domain', 'role', 'k', 'i']) AS m FROM entries) WHERE m.role != ''
), lines AS (
    SELECT 'a' || file_id AS file, line_no, text FROM csv_lines UNION ALL SELECT 'b' || file_id, line_no, text FROM study_lines
), fields AS (
    SELECT file, line_no, string_split(regexp_replace(text, '"[^"]*"', '', 'g'), ',') AS f FROM lines
), pixels AS (
    SELECT DISTINCT files.*, try_cast(d.f[list_position(h.f, 'details_id')] AS BIGINT) AS pixel
    FROM fields d JOIN fields h ON d.file = h.file AND h.line_no = 0 AND d.line_no > 0 JOIN files ON files.file = d.file
), experiments AS (SELECT DISTINCT domain, n_features, iteration FROM files),
counted AS (
    SELECT e.*, count(*) FILTER (role = 'sparse' AND f.domain = e.domain) AS training_files,
           count(*) FILTER (role = 'test' AND f.domain = e.domain) AS testing_files,
           count(*) FILTER (role = 'population') AS population_files, count(*) FILTER (role = 'train') AS pooled_files
    FROM experiments e JOIN files f USING (n_features, iteration) GROUP BY ALL
), tested AS (
    SELECT DISTINCT domain, n_features, iteration, pixel FROM pixels WHERE role = 'test' AND pixel IS NOT NULL
), leaks AS (
    SELECT domain, n_features, iteration, count(*) AS n_test, count(*) FILTER (EXISTS (
        SELECT 1 FROM pixels p WHERE p.pixel = t.pixel AND p.n_features = t.n_features AND p.iteration = t.iteration
        AND (p.role = 'train' OR p.role = 'sparse' AND p.domain = t.domain))) AS n_leaked
    FROM tested t GROUP BY ALL
)
SELECT c.*, training_files > 0 AND testing_files > 0 AND pooled_files > 0 AS complete,
       coalesce(n_test, 0) AS n_test, coalesce(n_leaked, 0) AS n_leaked
FROM counted c LEFT JOIN leaks USING (domain, n_features, iteration)
"""
