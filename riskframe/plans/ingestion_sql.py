"""DuckDB reference queries for the ``ingestion`` jobs."""

from riskframe.plans.common_sql import (
    TEMPLATE_CTES,
    number,
    numeric_column_names,
    value_list,
)
from riskframe.schema import DATASETS, TEST_TRANSACTION_TYPES

MERGE_IDENTITY_SQL = "UNION ALL".join(f"""
SELECT '{dataset}' AS dataset, t.transaction_id, {label} AS is_fraud, transaction_amt, card1,
       i.transaction_id IS NOT NULL AS has_identity, id_01, id_31, device_type, device_info
FROM {dataset}_transaction t LEFT JOIN {dataset}_identity i ON t.transaction_id = i.transaction_id
""" for dataset, label in (("train", "is_fraud"), ("test", "NULL::INT")))

IDENTITY_COVERAGE_SQL = "UNION ALL".join(f"""(
WITH t AS (SELECT transaction_id FROM {dataset}_transaction), i AS (SELECT transaction_id FROM {dataset}_identity)
SELECT '{dataset}' AS dataset,
       (SELECT count(*) FROM t) AS transaction_rows,
       (SELECT count(*) FROM i) AS identity_rows,
       (SELECT count(*) FROM t SEMI JOIN i USING (transaction_id)) AS matched_rows,
       (SELECT count(*) FROM t ANTI JOIN i USING (transaction_id)) AS unmatched_rows,
       (SELECT count(*) FROM i ANTI JOIN t USING (transaction_id)) AS orphan_rows,
       (SELECT count(*) FROM (SELECT 1 FROM i SEMI JOIN t USING (transaction_id)
                              GROUP BY transaction_id HAVING count(*) > 1)) AS multiplying_ids,
       (SELECT count(*) FROM t LEFT JOIN i USING (transaction_id)) AS joined_rows
)""" for dataset in DATASETS)

EXPORT_JSON_RECORDS_SQL = f"""
SELECT transaction_id, {number("transaction_amt")} AS transaction_amt, {number("dist1")} AS dist1,
       {number("d4")} AS d4, {number("d15")} AS d15, p_emaildomain, nan_cells
FROM (SELECT *, len(list_filter({value_list(numeric_column_names(TEST_TRANSACTION_TYPES), "DOUBLE")},
                                lambda x: isnan(x)))::INT AS nan_cells
      FROM test_transaction)
"""

SAMPLE_TEMPLATE_EXPORT_SQL = f"""
WITH {TEMPLATE_CTES}
SELECT sample_no, transaction_id, coalesce(transaction_dt, 0) AS transaction_dt,
       coalesce({number("transaction_amt")}, 0) AS transaction_amt, coalesce(product_cd, 'Unknown') AS product_cd,
       coalesce(card1, 0) AS card1, coalesce({number("dist1")}, 0) AS dist1,
       coalesce(r_emaildomain, 'Unknown') AS r_emaildomain, coalesce({number("id_01")}, 0) AS id_01,
       coalesce(device_type, 'Unknown') AS device_type
FROM samples WHERE sample_no <= 50
"""
