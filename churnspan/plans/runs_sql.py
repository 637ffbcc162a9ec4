"""DuckDB reference queries for loading mart files, kept as simple as possible."""

from churnspan.schemas import BIGINT, DOUBLE, MART

_SPELLING = {
    BIGINT: "[-+]?[0-9]+",
    DOUBLE: "[-+]?([0-9]+[.]?|[0-9]*[.][0-9]+)([eE][-+]?[0-9]+)?",
}

_TYPED = ", ".join(
    f"try_cast(fields[{index}] AS {field.dataType.simpleString()}) AS {field.name}"
    for index, field in enumerate(MART, 1)
)

_NUMBERS = [
    (f"fields[{index}]", field)
    for index, field in enumerate(MART, 1)
    if field.dataType in _SPELLING
]
_MISSPELT = " OR ".join(
    f"NOT regexp_full_match({expr}, '{_SPELLING[field.dataType]}')"
    for expr, field in _NUMBERS
)
_MISSING = " OR ".join(
    f"{expr} IS NULL" for expr, field in _NUMBERS if field.name != "age"
)
_TOO_LARGE = " OR ".join(
    f"{expr} IS NOT NULL AND isfinite({field.name}) IS NOT TRUE"
    for expr, field in _NUMBERS
)

CHECKED_LINES = f"""
    WITH cut AS (
        SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS pieces FROM mart_csv_lines),
    unquoted AS (
        SELECT *, [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields FROM cut)
    SELECT file_name, line_text, {_TYPED}, line_no > 1 AND line_text <> '' AS is_record,
           CASE WHEN len(pieces) <> 12 OR array_to_string(pieces, ',') <> line_text OR {_MISSPELT} THEN 'malformed'
                WHEN {_MISSING} THEN 'missing_value'
                WHEN {_TOO_LARGE} THEN 'number_too_large'
                WHEN tenure_days < 0 OR is_churned NOT IN (0, 1) THEN 'impossible_label' END AS reason,
           is_record AND reason IS NULL AS is_good
    FROM unquoted"""

MART_CSV_LOAD = f"SELECT {', '.join(MART.names)} FROM ({CHECKED_LINES}) WHERE is_good"

MART_CSV_REJECTS = f"""
    SELECT file_name, reason, count(*) AS n_lines, min(line_text) AS example
    FROM ({CHECKED_LINES}) WHERE is_record AND NOT is_good GROUP BY file_name, reason"""
