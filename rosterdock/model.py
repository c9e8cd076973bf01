"""Employee record fields and the schemas of the related data and metadata tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EMPLOYEE_SHEET = "EMPLOYEES"

FIELD_TYPES = {
    "client_code": TEXT,
    "emp_code": TEXT,
    "emp_name": TEXT,
    "cnic": TEXT,
    "passport_no": TEXT,
    "dob": DATE,
    "gender": TEXT,
    "mobile_no": TEXT,
    "email": TEXT,
    "join_date": DATE,
    "ins_start_date": DATE,
    "ins_end_date": DATE,
}
FIELDS = tuple(FIELD_TYPES)
DATE_FIELDS = tuple(
    field for field, data_type in FIELD_TYPES.items() if data_type == DATE
)
REQUIRED_FIELDS = ("client_code", "emp_code", "emp_name", "cnic")

# Maps staging column names to the longer headers used in the sheet template.
LONG_FIELD_NAMES = {
    "dob": "date_of_birth",
    "ins_start_date": "insurance_start_date",
    "ins_end_date": "insurance_end_date",
}

EMPLOYEE_KEY = ["client_code", "emp_code"]
ROW_KEY = ["upload_id", "row_no"]

# Standard terms: the coverage duration and the minimum employee age on the join date.
STANDARD_COVERAGE_DAYS = 365
MIN_JOINING_AGE_DAYS = 8000

CELL_SCHEMA = make_schema(kind=TEXT, text=TEXT)

WORKBOOKS_SCHEMA = make_schema(
    file_id=LONG, file_name=TEXT, received_at=TIME, content=BinaryType()
)
SHEET_HEADERS_SCHEMA = make_schema(
    sheet_id=LONG,
    file_id=LONG,
    sheet_index=INT,
    sheet_name=TEXT,
    headers=ArrayType(TEXT),
)
SHEET_ROWS_SCHEMA = make_schema(
    sheet_id=LONG, row_no=LONG, cells=ArrayType(CELL_SCHEMA)
)

RAW_COLUMNS = (*(LONG_FIELD_NAMES.get(field, field) for field in FIELDS), "remarks")
RAW_FILES_SCHEMA = make_schema(file_id=LONG, file_name=TEXT, received_at=TIME)
RAW_ROWS_SCHEMA = make_schema(
    file_id=LONG, row_no=LONG, **dict.fromkeys(RAW_COLUMNS, TEXT)
)
MATCH_REVIEWS_SCHEMA = make_schema(
    pair_id=LONG,
    left_file_id=LONG,
    left_row_no=LONG,
    right_file_id=LONG,
    right_row_no=LONG,
    same_person=BooleanType(),
)

STAGING = make_schema(upload_id=LONG, **FIELD_TYPES, file_name=TEXT, row_no=LONG)
AUDIT_EVENTS_SCHEMA = make_schema(
    upload_id=LONG, client_code=TEXT, file_name=TEXT, status=TEXT, logged_at=TIME
)
AUDIT = StructType(
    [
        *AUDIT_EVENTS_SCHEMA,
        *make_schema(total_rows=LONG, accepted_rows=LONG, rejected_rows=LONG),
    ]
)
ERRORS = make_schema(
    upload_id=LONG,
    row_no=LONG,
    emp_code=TEXT,
    error_code=TEXT,
    message=TEXT,
    logged_at=TIME,
)
REJECTED_SCHEMA = make_schema(
    sender=TEXT, upload_id=LONG, row_no=LONG, **FIELD_TYPES, error_codes=TEXT
)
MEMBERS_SCHEMA = make_schema(**FIELD_TYPES, upload_id=LONG)
