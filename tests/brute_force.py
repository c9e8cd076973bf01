"""Brute-force reference implementations of jobs that cannot be expressed in SQL, independent of the library's logic."""

import io
import re
import zipfile
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.dom import minidom

from rosterdock.functions.text import NULL_TOKENS

DECIMAL_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)
REQUIRED_COLUMNS = ["CLIENT_CODE", "EMP_CODE", "EMP_NAME", "CNIC"]
DATE_COLUMNS = [
    ["DATE_OF_BIRTH", "DOB"],
    ["JOIN_DATE"],
    ["INSURANCE_START_DATE", "INS_START_DATE"],
    ["INSURANCE_END_DATE", "INS_END_DATE"],
]
DATE_FORMATS = "%Y-%m-%d|%Y-%m-%d %H:%M:%S|%Y/%m/%d|%m/%d/%Y|%d/%m/%Y|%m-%d-%Y|%d-%m-%Y|%d-%b-%Y|%B %d, %Y|%Y%m%d"


def read_date(text):
    """Parse a date string, returning ``None`` if it is invalid."""
    text = text.strip(" ")
    if not re.fullmatch(r"[!-~]+((?<![-/:]) [!-~]+)*", text) or (
        text.isdigit() and len(text) != 8
    ):
        return None
    for date_format in DATE_FORMATS.split("|"):
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


@dataclass
class Sheet:
    name: str
    header_cells: list
    rows: list

    @property
    def headers(self):
        return [cell and cell[1] for cell in self.header_cells]

    @property
    def names(self):
        return [
            (header or "").strip().upper() or f"UNNAMED: {index}"
            for index, header in enumerate(self.headers)
        ]

    @property
    def clashes(self):
        return len(set(self.names)) < len(self.names)

    def column(self, name):
        return [
            row[self.names.index(name)] if name in self.names else None
            for row in self.rows
        ]


def read_workbook(content):
    """Parse a workbook into sheets of ``(kind, text)`` cells, with blanks as ``None``. Return ``None`` if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(
            archive.read("xl/" + part.removeprefix("/xl/"))
        ).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            text.data
            for child in node.getElementsByTagName(tag)
            for text in child.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    targets |= {
        rel.getAttribute("Type").split("/")[-1]: rel.getAttribute("Target")
        for rel in relationships
    }
    shared_strings = (
        [get_text(item, "t") for item in find_elements(targets["sharedStrings"], "si")]
        if "sharedStrings" in targets
        else []
    )
    date_format_ids = ["14", "22"]
    for custom_format in find_elements("styles.xml", "numFmt"):
        if "yy" in custom_format.getAttribute("formatCode"):
            date_format_ids.append(custom_format.getAttribute("numFmtId"))
    style_format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("styles.xml", "cellXfs")[0].getElementsByTagName(
            "xf"
        )
    ]
    uses_1904_epoch = find_elements("workbook.xml", "workbookPr")[0].getAttribute(
        "date1904"
    ) in ("1", "true")

    def read_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "b":
            return "boolean", ["FALSE", "TRUE"][int(raw_value)]
        if cell_type:
            return "text", (
                shared_strings[int(raw_value)] if cell_type == "s" else raw_value
            )
        if style_format_ids[int(cell.getAttribute("s") or 0)] in date_format_ids:
            epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
            return "date", str(
                epoch + timedelta(seconds=round(Decimal(raw_value) * 86400))
            )
        return "number", f"{Decimal(raw_value).normalize(DECIMAL_CONTEXT):f}"

    sheets = []
    for entry in find_elements("workbook.xml", "sheet"):
        cells = {
            c.getAttribute("r"): read_cell(c)
            for c in find_elements(targets[entry.getAttribute("r:id")], "c")
        }
        grid = {
            (int(address[1:]), ord(address[0]) - 65): cell
            for address, cell in cells.items()
            if cell
        }
        width = max((column + 1 for row, column in grid if row == 1), default=0)
        non_null_cells = {
            position: cell
            for position, cell in grid.items()
            if position[1] < width and cell[1] not in NULL_TOKENS
        }
        height = max((row for row, _ in non_null_cells), default=1)
        rows = [
            [non_null_cells.get((row, column)) for column in range(width)]
            for row in range(2, height + 1)
        ]
        sheets.append(
            Sheet(
                entry.getAttribute("name"),
                [grid.get((1, column)) for column in range(width)],
                rows,
            )
        )
    return sheets


def read_employee_sheet(content):
    """Return the upload status and the employee rows, each with four required text fields and four dates."""
    sheets = read_workbook(content)
    if sheets is None:
        return "UNREADABLE", []
    sheet = next((sheet for sheet in sheets if sheet.name == "EMPLOYEES"), None)
    if sheet is None:
        return "NO_SHEET", []
    if sheet.clashes:
        return "HEADER_CLASH", []
    if not sheet.rows:
        return "EMPTY", []
    if set(REQUIRED_COLUMNS) - set(sheet.names):
        return "MISSING_COLUMN", []
    date_columns = [
        sheet.column(aliases[0] if aliases[0] in sheet.names else aliases[-1])
        for aliases in DATE_COLUMNS
    ]
    if any(
        cell and not read_date(cell[1]) for column in date_columns for cell in column
    ):
        return "BAD_DATE", []
    text_columns = [
        [cell and cell[1] for cell in sheet.column(name)] for name in REQUIRED_COLUMNS
    ]
    return "LOADED", list(
        zip(
            *text_columns,
            *(
                [cell and read_date(cell[1]) for cell in column]
                for column in date_columns
            ),
        )
    )


def get_row_error_codes(rows):
    """Yield the error codes for each row returned by ``read_employee_sheet``."""
    cnic_counts = Counter(row[3] for row in rows)
    for (
        client_code,
        emp_code,
        emp_name,
        cnic,
        birth_date,
        join_date,
        start_date,
        end_date,
    ) in rows:
        error_flags = {
            f"MISSING_{column}": value is None
            for column, value in zip(
                REQUIRED_COLUMNS, (client_code, emp_code, emp_name, cnic)
            )
        }
        error_flags["DUPLICATE_CNIC"] = cnic is not None and cnic_counts[cnic] > 1
        error_flags["CLIENT_MISMATCH"] = (
            None not in (client_code, rows[0][0]) and client_code != rows[0][0]
        )
        error_flags["DATE_ORDER"] = (
            (birth_date and join_date and birth_date >= join_date)
            or (join_date and start_date and join_date > start_date)
            or (start_date and end_date and start_date >= end_date)
        )
        yield [error_code for error_code, failed in error_flags.items() if failed]


def upload(files, first_id):
    """Return the expected report and error log for uploading ``files``."""
    report, errors, upload_id = [], [], first_id
    for file in sorted(files, key=lambda file: file["file_id"]):
        status, rows = read_employee_sheet(file["content"])
        totals = [None] * 6
        if status == "LOADED":
            row_errors = list(get_row_error_codes(rows))
            errors += [
                (upload_id, index + 2, rows[index][1], code)
                for index, codes in enumerate(row_errors)
                for code in codes
            ]
            duplicate_count = sum(
                count for count in Counter(row[3] for row in rows).values() if count > 1
            )
            totals = [
                upload_id,
                rows[0][0],
                len(rows),
                duplicate_count,
                row_errors.count([]),
                len(rows) - row_errors.count([]),
            ]
            upload_id += 1
        report.append((file["file_id"], file["file_name"], status, *totals))
    return report, errors


def _stored(cell, type_name):
    """Cast a non-blank cell to ``type_name``, returning ``None`` if it does not fit the type."""
    kind, text = cell
    if type_name == "string":
        return text if len(text) <= 4000 else None
    if type_name == "timestamp_ntz" or kind != "number":
        return text if (type_name, kind) == ("timestamp_ntz", "date") else None
    if type_name == "decimal(18,4)":
        rounded = Decimal(text).quantize(Decimal("0.0001"), context=DECIMAL_CONTEXT)
        return rounded if abs(rounded) < 10**14 else None
    valid_range = (
        range(-(2**63), 2**63) if type_name == "bigint" else range(1 - 10**38, 10**38)
    )
    return int(text) if "." not in text and int(text) in valid_range else None


def _infer_storage_type(column):
    cells = [cell for cell in column if cell]
    kinds = {kind for kind, _ in cells}
    if kinds != {"number"}:
        return "timestamp_ntz" if kinds == {"date"} else "string"
    if any("." in text for _, text in cells):
        return "decimal(18,4)"
    return (
        "bigint"
        if all(_stored(cell, "bigint") is not None for cell in cells)
        else "decimal(38,0)"
    )


def import_files(files):
    """Return the expected outcome per file, column types per table, and ``(file_id, values)`` rows per table."""
    outcomes, schemas, table_rows = [], {}, {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        workbook = read_workbook(file["content"])
        sheets = {
            "ETL_IMPORT_FILE_DATA" + (f"_{index}" if index else ""): sheet
            for index, sheet in enumerate(workbook or [])
            if sheet.headers
        }
        for table, sheet in sheets.items():
            if table not in schemas and not sheet.clashes:
                schemas[table], table_rows[table] = {
                    name: _infer_storage_type(sheet.column(name))
                    for name in sheet.names
                }, []
        columns = [
            (schemas.get(table, {}).get(name), sheet.column(name))
            for table, sheet in sheets.items()
            for name in sheet.names
        ]
        error_flags = {
            "UNREADABLE": workbook is None,
            "HEADER_CLASH": any(sheet.clashes for sheet in sheets.values()),
            "UNKNOWN_COLUMN": any(type_name is None for type_name, _ in columns),
            "BAD_VALUE": any(
                cell and _stored(cell, type_name) is None
                for type_name, cells in columns
                for cell in cells
            ),
        }
        status = next(
            (error_code for error_code, failed in error_flags.items() if failed),
            "LOADED",
        )
        loaded_sheets = sheets if status == "LOADED" else {}
        outcomes.append(
            (
                file["file_id"],
                status,
                len(loaded_sheets),
                sum(len(sheet.rows) for sheet in loaded_sheets.values()),
            )
        )
        for table, sheet in loaded_sheets.items():
            typed_columns = (
                [c and _stored(c, type_name) for c in sheet.column(name)]
                for name, type_name in schemas[table].items()
            )
            table_rows[table] += [(file["file_id"], row) for row in zip(*typed_columns)]
    return outcomes, schemas, table_rows


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            larger, smaller = sorted(
                (components[src], components[dst]), key=len, reverse=True
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
