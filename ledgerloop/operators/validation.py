"""Checks on received upload files, as the ingest step applies them.

Upload lines arrive as raw text, one string column per possible header name. Every check needs a
count per (upload, column), so one aggregation over the lines gives all of them: non-null fields,
fields that are numbers, boolean tokens and bad flags. The per-upload results then come from that
small table joined to the uploads' headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloop.functions.parsing import BOOLEAN_TOKENS, NULL_TOKENS, NUMBER_PATTERN
from ledgerloop.schema import (
    FLAG_INPUT_COLUMNS, INGEST_COLUMNS, MONITORING_COLUMNS, NUMERIC_INPUT_COLUMNS,
    TEXT_INPUT_COLUMNS, TRAINING_COLUMNS,
)

READ_FAILURE = "Failed to read CSV file: No columns to parse from file"
MISSING = "Missing required columns: "
NO_ROWS = "CSV file contains no rows."
EMPTY = "Required columns contain only empty values: "
BAD_TYPES = "Columns contain values with unexpected types: "
VALID = "CSV file is valid."


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def nonnull_sql(c: str) -> str:
    return f"(`{c}` IS NOT NULL AND `{c}` NOT IN ({_sql_list(NULL_TOKENS)}))"


def number_sql(c: str) -> str:
    pattern = NUMBER_PATTERN.replace("\\", "\\\\")
    return f"rlike(`{c}`, '{pattern}')"


def number_value_sql(c: str) -> str:
    return f"CASE WHEN {nonnull_sql(c)} AND {number_sql(c)} THEN try_cast(trim(`{c}`) AS DOUBLE) END"


def line_stats(upload_lines: DataFrame) -> DataFrame:
    """Per upload: n_lines and, per input column, non-null, number, boolean and bad-flag counts."""
    aggs = ["CAST(count(1) AS BIGINT) AS n_lines"]
    for c in INGEST_COLUMNS:
        nn = nonnull_sql(c)
        aggs.append(f"count_if({nn}) AS `nonnull__{c}`")
        if c in NUMERIC_INPUT_COLUMNS or c in TEXT_INPUT_COLUMNS:
            aggs.append(f"count_if({nn} AND {number_sql(c)}) AS `number__{c}`")
        if c in TEXT_INPUT_COLUMNS:
            aggs.append(f"count_if({nn} AND `{c}` IN ({_sql_list(BOOLEAN_TOKENS)})) AS `bool__{c}`")
        if c in FLAG_INPUT_COLUMNS:
            aggs.append(f"count_if({nn} AND NOT coalesce({number_value_sql(c)} IN (0.0D, 1.0D), false)) AS `badflag__{c}`")
    return upload_lines.groupBy("upload_id").agg(*[F.expr(a) for a in aggs])


def with_missing(uploads: DataFrame) -> DataFrame:
    """Uploads with the columns that each input contract needs and the header lacks (null without a header)."""
    def missing(cols: list[str]) -> str:
        return ("CASE WHEN header IS NOT NULL THEN filter(array(" + _sql_list(cols) + "), "
                "c -> NOT coalesce(array_contains(header, c), false)) END")

    return uploads.withColumns({
        "missing_ingest": F.expr(missing(INGEST_COLUMNS)),
        "missing_training": F.expr(missing(sorted(TRAINING_COLUMNS))),
        "missing_monitoring": F.expr(missing(MONITORING_COLUMNS)),
    })


def upload_checks(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Uploads with their line statistics (zero for an upload without lines) and check arrays."""
    stats = line_stats(upload_lines)
    joined = with_missing(uploads).join(stats, "upload_id", "left")
    zero_cols = [c for c in stats.columns if c != "upload_id"]
    joined = joined.fillna(0, subset=zero_cols)

    def present(c: str) -> str:
        return f"coalesce(array_contains(header, '{c}'), false)"

    empty = "filter(array(" + ", ".join(
        f"IF({present(c)} AND n_lines > 0 AND `nonnull__{c}` = 0, '{c}', NULL)" for c in INGEST_COLUMNS
    ) + "), x -> x IS NOT NULL)"
    bad = []
    for c in NUMERIC_INPUT_COLUMNS:
        bad.append(f"IF({present(c)} AND `nonnull__{c}` > `number__{c}`, '{c}', NULL)")
    for c in TEXT_INPUT_COLUMNS:
        bad.append(f"IF({present(c)} AND `nonnull__{c}` > 0 AND (`number__{c}` = `nonnull__{c}` "
                   f"OR `bool__{c}` = `nonnull__{c}`), '{c}', NULL)")
    for c in FLAG_INPUT_COLUMNS:
        bad.append(f"IF({present(c)} AND `badflag__{c}` > 0, '{c}', NULL)")
    bad_types = "filter(array(" + ", ".join(bad) + "), x -> x IS NOT NULL)"
    return joined.withColumns({
        "empty_columns": F.expr(empty),
        "bad_type_columns": F.expr(bad_types),
    })


def verdicts(checks: DataFrame) -> DataFrame:
    """The ingest check's (is_valid, rows_count, message): the first failing rule wins."""
    return checks.selectExpr(
        "*",
        f"""CASE
            WHEN header IS NULL THEN '{READ_FAILURE}'
            WHEN size(missing_ingest) > 0 THEN concat('{MISSING}', array_join(missing_ingest, ', '))
            WHEN n_lines = 0 THEN '{NO_ROWS}'
            WHEN size(empty_columns) > 0 THEN concat('{EMPTY}', array_join(empty_columns, ', '))
            WHEN size(bad_type_columns) > 0 THEN concat('{BAD_TYPES}', array_join(bad_type_columns, ', '))
            ELSE '{VALID}' END AS message""",
    ).selectExpr(
        "*",
        f"message = '{VALID}' AS is_valid",
        "CAST(CASE WHEN header IS NULL OR size(missing_ingest) > 0 OR n_lines = 0 THEN 0 ELSE n_lines END AS BIGINT) AS rows_count",
    )


def missing_by_contract(checks: DataFrame) -> DataFrame:
    """One row per upload with a header and contract: the missing column names."""
    return checks.where("header IS NOT NULL").selectExpr(
        "upload_id",
        "stack(3, 'ingest', missing_ingest, 'training', missing_training, 'monitoring', missing_monitoring) AS (contract, missing)",
    ).selectExpr("upload_id", "contract", "missing", "CAST(size(missing) AS BIGINT) AS n_missing")


def _per_column(checks: DataFrame, cols: list[str], count_sql: str, invalid_sql: str, count_name: str,
                where: str) -> DataFrame:
    parts = ", ".join(
        f"'{c}', coalesce(array_contains(header, '{c}'), false), CAST({count_sql.format(c=c)} AS BIGINT), "
        f"{invalid_sql.format(c=c)}" for c in cols
    )
    return checks.where(where).selectExpr(
        "upload_id", f"stack({len(cols)}, {parts}) AS (column_name, _present, {count_name}, invalid)"
    ).where("_present").drop("_present")


def invalid_numeric(checks: DataFrame) -> DataFrame:
    """Per upload with a header and numeric column in it: fields that are not numbers."""
    return _per_column(checks, NUMERIC_INPUT_COLUMNS, "`nonnull__{c}` - `number__{c}`",
                       "`nonnull__{c}` > `number__{c}`", "bad_count", "header IS NOT NULL")


def invalid_string(checks: DataFrame) -> DataFrame:
    """Per upload with lines and text column in its header: all-number or all-boolean columns."""
    return _per_column(
        checks, TEXT_INPUT_COLUMNS, "`number__{c}`",
        "(`nonnull__{c}` > 0 AND (`number__{c}` = `nonnull__{c}` OR `bool__{c}` = `nonnull__{c}`))",
        "numeric_count", "header IS NOT NULL AND n_lines > 0",
    )


def invalid_binary(checks: DataFrame) -> DataFrame:
    """Per upload with a header and flag column in it: fields that are not the number 0 or 1."""
    return _per_column(checks, FLAG_INPUT_COLUMNS, "`badflag__{c}`", "`badflag__{c}` > 0",
                       "bad_count", "header IS NOT NULL")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Raw lines to typed transaction columns: finite numbers as doubles, 0/1 flags as int, text kept."""
    cols = ["upload_id", "line_no"]
    for c in INGEST_COLUMNS:
        v = number_value_sql(c)
        if c in NUMERIC_INPUT_COLUMNS:
            cols.append(f"CASE WHEN isnan({v}) OR abs({v}) = double('inf') THEN NULL ELSE {v} END AS `{c}`")
        elif c in FLAG_INPUT_COLUMNS:
            cols.append(f"CASE WHEN {v} = 0.0D THEN 0 WHEN {v} = 1.0D THEN 1 END AS `{c}`")
        else:
            cols.append(f"CASE WHEN {nonnull_sql(c)} THEN `{c}` END AS `{c}`")
    return lines.selectExpr(*cols)
