"""DuckDB SQL equivalents of the ``requests`` jobs, giving their output once the stream is fully processed."""

from riskframe.plans.requests_sql import VALIDATION_CTES

STREAM_DEDUP_SQL = (
    "SELECT DISTINCT request_id, received_at, request_body FROM score_requests"
)

STREAM_VALIDATE_SQL = f"""
WITH {VALIDATION_CTES}
SELECT received_at::DATE AS received_day, coalesce(reason, 'accepted') AS outcome, count(*) AS deliveries,
       coalesce(sum(record_count), 0)::BIGINT AS record_total
FROM score_requests JOIN verdicts USING (request_id) GROUP BY ALL
"""
