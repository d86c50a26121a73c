"""Holdout rows that each model must return, with baseline predictions, computed in DuckDB."""

from __future__ import annotations

import pandas as pd

from tests.comparing import connect_duckdb


def _query_with_cutoff(
    data_dir: str, table: str, holdout_days: int, query: str
) -> pd.DataFrame:
    """Run a query against ``records``: the deduplicated table plus ``cutoff`` and ``is_past``."""
    connection = connect_duckdb(data_dir)
    connection.execute(
        f"""CREATE TABLE records AS SELECT *, received_at < cutoff AS is_past
        FROM (SELECT DISTINCT *, max(received_at::DATE) OVER () - {holdout_days - 1} AS cutoff
              FROM {table})"""
    )
    return connection.sql(query).df()


def load_churn_holdout(data_dir: str) -> pd.DataFrame:
    """Load the churn holdout set. The baseline score is the time since the user's last startup."""
    query = """
        SELECT app_id, user_id, -max(since) FILTER (is_past AND since < 0) AS baseline,
            NOT bool_or(since >= 0 AND since < 14 * 86400000::BIGINT) AS churned
        FROM (SELECT *, start_time_ms::HUGEINT - epoch_ms(cutoff) AS since FROM records)
        WHERE app_id IS NOT NULL AND user_id IS NOT NULL
            AND start_time_ms BETWEEN 1 AND 253402214399999
        GROUP BY ALL HAVING baseline IS NOT NULL"""
    return _query_with_cutoff(data_dir, "startup_logs", 14, query)


def load_next_page_holdout(data_dir: str) -> pd.DataFrame:
    """Load the next-page holdout set. The baseline is each page's most frequent next page.

    ``known`` lists the app's next pages seen before the cutoff.
    """
    query = """
        WITH moves AS (
            FROM records WHERE app_id IS NOT NULL AND current_page IS NOT NULL AND next_page != ''
        ), past AS (
            SELECT app_id, current_page, next_page, count(*) AS n FROM moves WHERE is_past
            GROUP BY ALL
        ), commonest AS (
            SELECT app_id, current_page, first(next_page ORDER BY n DESC, next_page) AS baseline
            FROM past GROUP BY ALL
        ), apps AS (SELECT app_id, list(DISTINCT next_page) AS known FROM past GROUP BY ALL)
        SELECT log_id, app_id, current_page, next_page, baseline, known
        FROM moves LEFT JOIN commonest USING (app_id, current_page) LEFT JOIN apps USING (app_id)
        WHERE NOT is_past"""
    return _query_with_cutoff(data_dir, "page_visit_logs", 7, query)


def load_city_day_holdout(data_dir: str) -> pd.DataFrame:
    """Load holdout startup counts per city and day. The baseline is the count a week earlier."""
    query = """
        WITH valid AS (
            SELECT *, make_timestamp(start_time_ms * 1000)::DATE AS date FROM records
            WHERE city IS NOT NULL AND user_id IS NOT NULL AND app_id IS NOT NULL
                AND start_time_ms BETWEEN 1 AND 253402214399999)
        SELECT city, (cutoff + ahead::INTEGER)::TEXT AS day,
            count(*) FILTER (date = cutoff + ahead::INTEGER) AS actual_count,
            count(*) FILTER (is_past AND date = cutoff + ahead::INTEGER - 7) AS baseline
        FROM valid, range(7) AS days(ahead)
        GROUP BY city, cutoff, ahead HAVING bool_or(is_past AND date < cutoff)"""
    return _query_with_cutoff(data_dir, "startup_logs", 7, query)


def load_error_category_holdout(data_dir: str) -> pd.DataFrame:
    """Load the error holdout set. The baseline is each exception's most frequent category.

    ``known`` lists all categories in the training data.
    """
    query = """
        WITH errors AS (
            SELECT *, split_part(coalesce(error_detail, ''), ':', 1) AS exception,
                is_past AND coalesce(error_major, '') != '' AS is_training
            FROM records
        ), commonest AS (
            SELECT exception, mode(error_major) AS baseline FROM errors WHERE is_training
            GROUP BY ALL)
        SELECT log_id, error_major, baseline,
            (SELECT list(DISTINCT error_major) FROM errors WHERE is_training) AS known
        FROM errors LEFT JOIN commonest USING (exception) WHERE NOT is_training"""
    return _query_with_cutoff(data_dir, "error_logs", 7, query)
