"""Test workbooks built from raw XML, so that a bug shared by the library's reader and writer cannot go unnoticed."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles 1 to 3 are date formats; 4 and 5 are number formats whose format codes contain date letters.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEETML_NS}"><numFmts>
    <numFmt numFmtId="170" formatCode="[$-409]d\\ mmmm\\ yyyy;@"/>
    <numFmt numFmtId="171" formatCode="0.0&quot; days&quot;;[Red]\\-0.0"/>
    <numFmt numFmtId="172" formatCode="0\\h_m"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="22"/><xf numFmtId="170"/>
    <xf numFmtId="171"/><xf numFmtId="172"/></cellXfs></styleSheet>"""

HEADERS = ["CLIENT_CODE", "EMP_CODE", "EMP_NAME", "CNIC"]


def _cell(address, value):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _build_sheet_data_xml(rows):
    return "".join(
        f'<row r="{row_no}">'
        + "".join(_cell(f"{chr(65 + i)}{row_no}", v) for i, v in enumerate(row))
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )


def workbook(sheets, shared_strings="", use_1904_epoch=False):
    """Build a workbook and return its bytes. Each sheet is a list of rows or a string of row XML.

    Worksheet parts are numbered in reverse to catch readers that infer sheet order from part names.
    """
    parts = {
        "xl/styles.xml": STYLES_XML,
        "xl/text.xml": f'<sst xmlns="{SPREADSHEETML_NS}">{shared_strings}</sst>',
    }
    relationships = [("styles", "styles.xml"), ("sharedStrings", "/xl/text.xml")]
    sheet_entries = ""
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        sheet_data = rows if isinstance(rows, str) else _build_sheet_data_xml(rows)
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        )
        sheet_entries += (
            f'<sheet name="{name}" sheetId="{index + 7}" r:id="r{len(relationships)}"/>'
        )
        relationships.append(("worksheet", part))

    def build_relationships_xml(targets):
        elements = (
            f'<Relationship Id="r{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    parts["_rels/.rels"] = build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )
    parts["xl/_rels/workbook.xml.rels"] = build_relationships_xml(relationships)
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{str(use_1904_epoch).lower()}"/>'
        f"<sheets>{sheet_entries}</sheets></workbook>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_employee_workbook(*cnics, client="A"):
    """Build an employee workbook with one row per CNIC."""
    rows = [[client, f"E{index}", "Name", cnic] for index, cnic in enumerate(cnics, 1)]
    return workbook({"EMPLOYEES": [HEADERS, *rows]})
