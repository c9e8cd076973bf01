"""Shared SQL fragments for the DuckDB queries, implemented independently of the Spark code."""

FIELDS = """client_code, emp_code, emp_name, cnic, passport_no, dob, gender, mobile_no, email, join_date,
    ins_start_date, ins_end_date"""

_NULL_MARKERS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

# Supported date formats as (regex, strptime format) pairs, in order of precedence.
_DATE_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    (r"[A-Za-z]+ \d\d?, \d{4}", "%B %d, %Y"),
    (r"\d{8}", "%Y%m%d"),
)


def filled(expr: str) -> str:
    """Return SQL that evaluates to ``expr``, or null if it is empty or a null marker."""
    return f"CASE WHEN {expr} NOT IN ({_NULL_MARKERS}) THEN {expr} END"


def as_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as a date, yielding null if parsing fails."""
    parse_exprs = (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN try_strptime(trim({expr}), '{fmt}') END"
        for pattern, fmt in _DATE_FORMATS
    )
    return (
        f"list_filter([{', '.join(parse_exprs)}], lambda day: year(day) > 0)[1]::DATE"
    )


def upper(expr: str) -> str:
    """Return SQL that uppercases ``expr`` and expands sharp s to ``SS``, which DuckDB's ``upper`` does not do."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


PERSON_ID_EXPR = """CASE WHEN regexp_full_match(translate(cnic, '- ', ''), '[0-9]{13}')
    AND translate(cnic, '- ', '') <> repeat(translate(cnic, '- ', '')[1], 13) THEN translate(cnic, '- ', '') END"""

# Staged rows with their upload's sender, their validation error codes and a rejected flag.
VALIDATED_CTE = """
judged AS (
    SELECT *, len(faults) > 0 AS rejected FROM (
        SELECT *, list_filter([
            CASE WHEN client_code <> sender THEN 'CLIENT_MISMATCH' END,
            CASE WHEN dob >= join_date OR join_date > ins_start_date OR ins_start_date >= ins_end_date
                THEN 'DATE_ORDER' END,
            CASE WHEN same_cnic > 1 THEN 'DUPLICATE_CNIC' END,
            CASE WHEN client_code IS NULL THEN 'MISSING_CLIENT_CODE' END,
            CASE WHEN cnic IS NULL THEN 'MISSING_CNIC' END,
            CASE WHEN emp_code IS NULL THEN 'MISSING_EMP_CODE' END,
            CASE WHEN emp_name IS NULL THEN 'MISSING_EMP_NAME' END
        ], lambda code: code IS NOT NULL) AS faults
        FROM (
            SELECT *, count(cnic) OVER (PARTITION BY upload_id, cnic) AS same_cnic,
                first_value(client_code) OVER upload AS sender, first_value(file_name) OVER upload AS first_file
            FROM staging_rows WINDOW upload AS (PARTITION BY upload_id ORDER BY row_no))))"""

# Raw employee rows cast to the staging schema, with the names of their unparseable date fields.
TYPED_CTE = f"""
typed AS (
    SELECT file_id, row_no, {filled("client_code")} AS client_code, {filled("emp_code")} AS emp_code,
        {filled("emp_name")} AS emp_name, {filled("cnic")} AS cnic, {filled("passport_no")} AS passport_no,
        born AS dob, {filled("gender")} AS gender, {filled("mobile_no")} AS mobile_no, {filled("email")} AS email,
        joined AS join_date, started AS ins_start_date, ended AS ins_end_date,
        concat_ws(',',
            CASE WHEN born IS NULL AND {filled("date_of_birth")} IS NOT NULL THEN 'dob' END,
            CASE WHEN joined IS NULL AND {filled("join_date")} IS NOT NULL THEN 'join_date' END,
            CASE WHEN started IS NULL AND {filled("insurance_start_date")} IS NOT NULL THEN 'ins_start_date' END,
            CASE WHEN ended IS NULL AND {filled("insurance_end_date")} IS NOT NULL THEN 'ins_end_date' END
        ) AS junk_fields
    FROM (
        SELECT *, {as_date("date_of_birth")} AS born, {as_date("join_date")} AS joined,
            {as_date("insurance_start_date")} AS started, {as_date("insurance_end_date")} AS ended
        FROM employee_rows))"""

# One row per sheet column with its normalized name, and one per non-blank cell with its cast to each storage type.
SHEETS_CTE = rf"""
sheet_columns AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_id, column_name) > 1 AS clashes FROM (
        SELECT *, coalesce(
            nullif({upper(f"regexp_replace(raw_header, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')")}, ''),
            'UNNAMED: ' || column_index) AS column_name
        FROM (
            SELECT sheet_id, file_id, sheet_index, sheet_name, unnest(headers) AS raw_header,
                (generate_subscripts(headers, 1) - 1)::INT AS column_index
            FROM sheet_heads))),
usable_columns AS (SELECT * FROM sheet_columns QUALIFY NOT bool_or(clashes) OVER (PARTITION BY sheet_id)),
sheet_cells AS (
    SELECT sheet_id, row_no, column_index, column_name, cell.text AS text,
        coalesce(cell.kind = 'number' AND regexp_full_match(cell.text, '-?\d+(\.\d+)?'), false) AS is_number,
        is_number AND NOT regexp_matches(cell.text, '\.\d*[1-9]') AS is_whole,
        CASE WHEN is_whole THEN try_cast(split_part(cell.text, '.', 1) AS BIGINT) END AS as_bigint,
        CASE WHEN is_whole THEN try_cast(split_part(cell.text, '.', 1) AS DECIMAL(38, 0)) END AS as_huge,
        CASE WHEN is_number THEN try_cast(try_cast(cell.text AS DECIMAL(38, 4)) AS DECIMAL(18, 4)) END AS as_fraction,
        CASE WHEN cell.kind = 'date' AND regexp_full_match(cell.text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND cell.text >= '0001' THEN try_strptime(cell.text, '%Y-%m-%d %H:%M:%S') END AS as_time,
        CASE WHEN length(cell.text) <= 4000 THEN cell.text END AS as_text
    FROM (SELECT *, unnest(cells) AS cell, (generate_subscripts(cells, 1) - 1)::INT AS column_index FROM sheet_rows)
    JOIN sheet_columns USING (sheet_id, column_index)
    WHERE cell.kind IS DISTINCT FROM 'error' AND {filled("cell.text")} IS NOT NULL)"""

# Aggregate expression that infers a storage type from ``sheet_cells``.
STORAGE_TYPE_EXPR = """CASE
    WHEN count(text) = 0 THEN 'string'
    WHEN count(as_bigint) = count(text) THEN 'bigint'
    WHEN bool_and(is_whole) THEN 'decimal(38,0)'
    WHEN bool_and(is_number) THEN 'decimal(18,4)'
    WHEN count(as_time) = count(text) THEN 'timestamp_ntz'
    ELSE 'string' END"""

# Whether a row of ``sheet_cells`` can be cast to ``storage_type``.
IS_CASTABLE_EXPR = """CASE storage_type
    WHEN 'bigint' THEN as_bigint IS NOT NULL
    WHEN 'decimal(38,0)' THEN as_huge IS NOT NULL
    WHEN 'decimal(18,4)' THEN as_fraction IS NOT NULL
    WHEN 'timestamp_ntz' THEN as_time IS NOT NULL
    ELSE as_text IS NOT NULL END"""
