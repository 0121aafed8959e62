"""Parse uploaded CSV files into typed rows, using each file's own header.

Spark's CSV reader applies one schema to all files and tolerates malformed quoting. Uploads differ in column layout,
and invalid lines must be quarantined with reasons, so lines are parsed with SQL expressions instead. Headers are
joined to the lines without partitioning by file, so one huge upload has the same parallelism as many small ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.expressions import sql_string_list, named_columns
from riskmart.operators.joins import lookup
from riskmart.operators.validation import BALANCES, RULES, failed_rules_sql
from riskmart.sources.workspace import materialize

# Maps each feed column to its CSV header name.
HEADER_NAMES = {
    "step": "step",
    "tx_type": "type",
    "amount": "amount",
    "old_balance_orig": "oldbalanceOrg",
    "new_balance_orig": "newbalanceOrig",
    "old_balance_dest": "oldbalanceDest",
    "new_balance_dest": "newbalanceDest",
    "name_orig": "nameOrig",
    "name_dest": "nameDest",
    "is_fraud": "isFraud",
}
# Default values, as SQL literals, for optional columns missing from a file's header.
_DEFAULTS = {"name_orig": "'C_MANUAL'", "name_dest": "'M_MANUAL'", "is_fraud": "NULL"}
REQUIRED_NAMES = tuple(
    name for column, name in HEADER_NAMES.items() if column not in _DEFAULTS
)
_TEXT_COLUMNS = ("tx_type", "name_orig", "name_dest")
_INTEGER_COLUMNS = ("step", "is_fraud")

# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

_IS_NOT_BLANK = "trim(line_text) != ''"


def _fields(line: str) -> str:
    """Return SQL that splits a CSV line into fields, keeping their quotes; null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_CSV_LINE_PATTERN}' THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),') END"""


def _unquote(field: str) -> str:
    """Return SQL that unquotes and unescapes a field; null if the result is empty."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unescaped}, {field}), '')"""


def _number(text: str) -> str:
    """Return SQL that parses decimal text as a double.

    Any other text becomes NaN, which fails every validation rule, including the one for the nullable label.
    """
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN double({text}) WHEN {text} IS NOT NULL THEN double('NaN') END"


def _field_or_default(column: str) -> str:
    """Return SQL that extracts a column's field, using the default if the header omits an optional column."""
    position = f"places[{list(HEADER_NAMES).index(column)}]"
    field = f"get(fields, {position} - 1)"
    return (
        f"IF({position} = 0, {_DEFAULTS[column]}, {field})"
        if column in _DEFAULTS
        else field
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return one row of header metadata per file.

    ``header_id`` is the header's line id and ``width`` its column count. ``places`` holds the 1-based positions of the
    known columns (0 if absent), and ``missing_columns`` lists the absent required ones. ``batch_id`` is an
    order-sensitive hash of the file's name and lines.
    """
    line_hash = "CAST(hash(line_text) AS DECIMAL(10, 0))"
    files = lines.groupBy("file_name").agg(
        *named_columns(
            header_id=f"min(line_id) FILTER (WHERE {_IS_NOT_BLANK})",
            header=f"min_by(line_text, line_id) FILTER (WHERE {_IS_NOT_BLANK})",
            checksum="sum(CAST(xxhash64(line_text) AS DECIMAL(38, 0)))",
            # Weight each line's hash by its position in the file, so that reordering lines changes the checksum.
            order_checksum=f"sum({line_hash} * line_id) - sum({line_hash}) * min(line_id)",
        )
    )
    names_sql = f"coalesce(transform({_fields('header')}, field -> {_unquote('field')}), array())"
    return files.selectExpr("*", f"{names_sql} AS names").selectExpr(
        "file_name",
        "header_id",
        "array_size(names) AS width",
        f"transform(array({sql_string_list(HEADER_NAMES.values())}), name -> int(array_position(names, name))) AS places",
        f"array_join(array_except(array({sql_string_list(REQUIRED_NAMES)}), names), ',') AS missing_columns",
        "md5(concat_ws('/', checksum, order_checksum, file_name)) AS batch_id",
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse data lines into the feed columns and ``reasons``, skipping files with missing required columns.

    ``reasons`` is empty for a valid line, otherwise 'malformed' or the header names of the fields that fail validation.
    """
    layouts = headers.filter("missing_columns = ''").select(
        "file_name", "header_id", "width", "places"
    )
    data_lines = lookup(
        lines.filter(_IS_NOT_BLANK), layouts, "file_name", row_id="line_id"
    ).filter("line_id > header_id")

    field_exprs = {column: _field_or_default(column) for column in HEADER_NAMES}
    typed_exprs = (
        f"{column if column in _TEXT_COLUMNS else _number(column)} AS {column}"
        for column in HEADER_NAMES
    )
    rules = RULES | {"step": f"{RULES['step']} AND step = rint(step)"}
    reasons_sql = failed_rules_sql(
        {HEADER_NAMES[column]: rule for column, rule in rules.items()}
    )

    line_cols = lines.columns
    return (
        data_lines.selectExpr("*", f"{_fields('line_text')} AS fields")
        .select(
            *line_cols,
            *named_columns(
                malformed="fields IS NULL OR array_size(fields) > width", **field_exprs
            ),
        )
        .select(
            *line_cols,
            "malformed",
            *named_columns(**{column: _unquote(column) for column in HEADER_NAMES}),
        )
        # The generator blocks predicate pushdown, which could otherwise make Spark re-parse a line for every rule.
        .selectExpr(
            *line_cols, f"inline(array(struct(malformed, {', '.join(typed_exprs)})))"
        )
        .selectExpr(
            *line_cols,
            *HEADER_NAMES,
            f"IF(malformed, 'malformed', {reasons_sql}) AS reasons",
        )
    )


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines: ``line_id`` and ``file_name``, followed by the data columns cast to the feed's types."""
    columns = [
        "step",
        "tx_type",
        "amount",
        "name_orig",
        "name_dest",
        *BALANCES,
        "is_fraud",
    ]
    int_casts = {
        column: expr(f"try_cast({column} AS INT)") for column in _INTEGER_COLUMNS
    }
    return (
        parsed.filter("reasons = ''")
        .select("line_id", "file_name", *columns)
        .withColumns(int_casts)
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reasons != ''").select(
        "line_id", "file_name", "line_text", "reasons"
    )


def as_feed(lines: DataFrame) -> DataFrame:
    """Convert all data lines to feed rows, sequenced by line id.

    Invalid lines get a null ``step`` so that downstream validation rejects them.
    """
    headers = materialize(read_headers(lines))
    if invalid_header := headers.filter("missing_columns != ''").first():
        raise ValueError(
            f"{invalid_header.file_name} lacks the required columns {invalid_header.missing_columns}"
        )
    return materialize(
        parse_lines(lines, headers).selectExpr(
            "line_id AS seq_no",
            "IF(reasons = '', try_cast(step AS INT), NULL) AS step",
            *(column for column in HEADER_NAMES if column not in _INTEGER_COLUMNS),
            "try_cast(is_fraud AS INT) AS is_fraud",
        )
    )
