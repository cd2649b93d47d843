"""DuckDB SQL equivalents of the results returned by the ``encoding`` jobs."""

from riskframe.functions.features import FEATURES
from riskframe.plans.cleaning_sql import PREPARATION_CTES
from riskframe.plans.common_sql import (
    TEST_JOINED,
    TRAIN_JOINED,
    unpivot_categories,
    cells,
    with_row_number,
    numeric_column_names,
    value_list,
    vocabulary,
)
from riskframe.schema import TRAIN_TRANSACTION_TYPES

_NUMERIC_INPUTS = numeric_column_names(
    TRAIN_TRANSACTION_TYPES, "transaction_id", "is_fraud", "transaction_dt"
)

CATEGORY_INDEX_SQL = f"SELECT column_name, category, row_count, category_no FROM {vocabulary(TRAIN_JOINED)}"

FOLD_RARE_CATEGORIES_SQL = f"""
SELECT column_name, count(*) AS category_count, count(*) FILTER (category_no > 126) AS folded_categories,
       coalesce(sum(row_count) FILTER (category_no > 126), 0)::BIGINT AS folded_rows,
       (count(*) FILTER (category_no <= 126))::INT AS bucket_no,
       arg_max(category, category_no) FILTER (category_no <= 126) AS last_kept
FROM {vocabulary(TRAIN_JOINED)} GROUP BY column_name
"""

_CATEGORY_LOOKUP_CTES = f"""
known AS MATERIALIZED (
    SELECT *, (row_number() OVER (ORDER BY column_no, category_no) - 1)::INT AS slot FROM {vocabulary(TRAIN_JOINED)}),
payments AS MATERIALIZED {with_row_number(TEST_JOINED)},
looked_up AS (
    SELECT row_no, transaction_id, column_no, column_name, category, category_no, slot, coalesce(size, 0) AS size
    FROM {unpivot_categories("payments", "row_no", "transaction_id")}
    LEFT JOIN known USING (column_no, column_name, category)
    LEFT JOIN (SELECT column_name, count(*) AS size FROM known GROUP BY ALL) USING (column_name))"""

UNSEEN_CATEGORIES_SQL = f"""
WITH {_CATEGORY_LOOKUP_CTES}
SELECT column_name, category, count(*) AS row_count, count(*) / (SELECT count(*) FROM payments) AS row_share,
       min(transaction_id) AS first_transaction_id
FROM looked_up WHERE category_no IS NULL GROUP BY column_name, category
"""

INDEX_CATEGORIES_SQL = f"""
WITH {_CATEGORY_LOOKUP_CTES}
SELECT transaction_id, list(coalesce(category_no, size)::INT ORDER BY column_no) AS indexes,
       (count(*) - count(category_no))::INT AS unseen_count
FROM looked_up GROUP BY row_no, transaction_id
"""

ONE_HOT_SQL = f"""
WITH {_CATEGORY_LOOKUP_CTES}
SELECT transaction_id, (SELECT count(*) FROM known)::INT AS vector_size,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM looked_up GROUP BY row_no, transaction_id
"""

ASSEMBLE_VECTOR_SQL = f"""
SELECT *, len(list_filter(features, lambda x: isnan(x)))::INT AS missing_entries
FROM (SELECT transaction_id, is_fraud,
             list_transform({value_list(_NUMERIC_INPUTS, "DOUBLE")}, lambda x: coalesce(x, 'NaN'::DOUBLE)) AS features
      FROM train_transaction)
"""

STANDARD_SCALE_SQL = f"""
WITH payments AS MATERIALIZED {with_row_number("test_transaction")},
deviations AS (
    SELECT column_name, stddev_samp(value) AS deviation FROM {cells("train_transaction", _NUMERIC_INPUTS, "DOUBLE")}
    WHERE NOT isnan(value) GROUP BY ALL HAVING count(DISTINCT value) > 1)
SELECT transaction_id,
       list(CASE WHEN NOT isnan(value) THEN coalesce(value / deviation, 0) END ORDER BY column_no) AS scaled
FROM {cells("payments", _NUMERIC_INPUTS, "DOUBLE", "row_no", "transaction_id")} LEFT JOIN deviations USING (column_name)
GROUP BY row_no, transaction_id
"""

# One row per payment and feature vector entry. Entries are ordered by vector segment (``stretch``), then by column.
_VECTOR_ENTRY_CTES = f"""{PREPARATION_CTES},
known AS MATERIALIZED (
    SELECT * FROM {vocabulary("(SELECT * FROM payments WHERE split_name = 'train')")}
    SEMI JOIN kept USING (column_name)),
continuous AS (
    SELECT row_no, 1 AS stretch, column_no, filled AS value FROM kept_numbers WHERE column_name != 'transaction_dt'
    UNION ALL
    SELECT row_no, 2, column_no, coalesce(value, 0) FROM {cells("prepared", FEATURES, "DOUBLE", "row_no")}),
categorical AS (
    SELECT row_no, 3 AS stretch, column_no, category_no, coalesce(size, 0) AS size
    FROM {unpivot_categories("payments", "row_no")} JOIN kept USING (column_name)
    LEFT JOIN known USING (column_no, category)
    LEFT JOIN (SELECT column_no, count(*) AS size FROM known GROUP BY ALL) USING (column_no))"""

PREPARE_TREE_SQL = f"""
WITH {_VECTOR_ENTRY_CTES},
entries AS (
    SELECT * FROM continuous
    UNION ALL
    SELECT row_no, stretch, column_no, least(coalesce(category_no, size), 127) FROM categorical)
SELECT transaction_id, split_name, is_fraud, class_weight, features
FROM prepared
JOIN (SELECT row_no, list(value ORDER BY stretch, column_no) AS features FROM entries GROUP BY row_no) USING (row_no)
"""

PREPARE_LINEAR_SQL = f"""
WITH {_VECTOR_ENTRY_CTES},
training AS (SELECT row_no FROM payments WHERE split_name = 'train'),
deviations AS (
    SELECT stretch, column_no, 0 AS category_no,
           CASE WHEN count(DISTINCT value) > 1 THEN stddev_samp(value) END AS deviation
    FROM (SELECT * REPLACE (CASE WHEN row_no IN (FROM training) THEN value END AS value) FROM continuous) GROUP BY ALL
    UNION ALL
    SELECT 3, column_no, category_no, CASE WHEN row_count < n THEN sqrt(row_count * (n - row_count) / n / (n - 1)) END
    FROM (SELECT *, (SELECT count(*) FROM training) AS n FROM known)),
layout AS (SELECT *, (row_number() OVER (ORDER BY stretch, column_no, category_no) - 1)::INT AS slot FROM deviations),
entries AS (
    SELECT row_no, stretch, column_no, 0 AS category_no, value FROM continuous
    UNION ALL
    SELECT row_no, stretch, column_no, category_no, 1 FROM categorical),
vectors AS (
    SELECT row_no, list(slot ORDER BY slot) AS slots, list(value / deviation ORDER BY slot) AS slot_values
    FROM entries JOIN layout USING (stretch, column_no, category_no) WHERE value / deviation != 0 GROUP BY row_no)
SELECT transaction_id, split_name, is_fraud, class_weight, (SELECT count(*) FROM layout)::INT AS vector_size,
       coalesce(slots, []) AS slots, coalesce(slot_values, []) AS slot_values
FROM prepared LEFT JOIN vectors USING (row_no)
"""
