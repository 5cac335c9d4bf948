"""Plain-Python reference implementation of file and archive parsing, used to verify Spark."""

import io
import re
import zipfile
from collections import namedtuple
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

Record = namedtuple("Record", "number line fields codes code colname row")

ERROR_REASONS = {
    1: "too few fields",
    2: "too many fields or unclosed quote",
    3: "invalid value",
    4: "null in required column",
    5: "value too long",
}
_BITS = {"TINYINT": 8, "SMALLINT": 16, "INT": 32, "BIGINT": 64}
_BOOLEANS = {
    **dict.fromkeys("t true y yes 1".split(), True),
    **dict.fromkeys("f false n no 0".split(), False),
}
_DATE_PATTERN = r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)"
_TIMESTAMP_PATTERNS = {
    "yyyy-MM-dd HH:mm:ss": _DATE_PATTERN
    + r" (?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)",
    "M/d/yyyy H:mm:ss": r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4}) "
    r"(?P<hour>\d\d?):(?P<minute>\d\d):(?P<second>\d\d)",
}


class File:
    """Expected load result for a landed file: its valid, rejected and loaded records."""

    def __init__(self, landed_file, layout):
        self.landed = landed_file
        self.layout = layout
        self.table = layout.table
        self.id = landed_file.file_id
        self.lines = split_lines(landed_file.content)
        self.records = read_records(landed_file.content, layout)
        self.sound = [record for record in self.records if not record.code]
        self.rejects = [record for record in self.records if record.code]
        self.fails = len(self.rejects) >= max(layout.max_errors, 1)
        self.status = "failed" if self.fails else "loaded"
        self.loaded = [] if self.fails else self.sound


def split_lines(text):
    return [line.rstrip("\n") for line in io.StringIO(text, newline=None)]


def read_records(text, layout):
    if layout.multiline:
        raw_records = _multiline_records(text, layout)
    else:
        raw_records = split_lines(text)[layout.header_lines :]
    numbered = enumerate(raw_records, layout.header_lines + 1)
    return [read_record(line, layout, number) for number, line in numbered if line]


def split_fields(line, delimiter):
    """Split a record into fields, or return None if its quoting is malformed."""
    fields, state = [None], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == delimiter:
            fields.append(None)
            state = "start"
        elif state == "start":
            fields[-1], state = (
                ([], "quoted") if character == '"' else ([character], "plain")
            )
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1].append(character)
            state = "quoted" if state == "closed" else state
    return (
        None
        if state == "quoted"
        else [None if f is None else "".join(f) for f in fields]
    )


def read_record(line, layout, number=0):
    columns = layout.table.columns
    fields = split_fields(line, layout.delimiter)
    if fields is None or len(fields) > len(columns):
        return Record(number, line, fields, None, 2, None, None)
    if len(fields) < len(columns) and not layout.fill_missing:
        return Record(number, line, fields, None, 1, columns[len(fields)].name, None)
    padded = fields + [None] * (len(columns) - len(fields))
    row, codes = zip(
        *(read_value(text, column, layout) for text, column in zip(padded, columns))
    )
    code, colname = next(
        ((c, column.name) for c, column in zip(codes, columns) if c), (None, None)
    )
    return Record(number, line, fields, codes, code, colname, row)


def read_value(text, column, layout):
    """Parse a field, returning (value, None) on success or (None, error code) on failure."""
    if text is None:
        return None, 4 if column.required else None
    if column.is_text:
        if column.width and len(text.rstrip(" ")) > column.width:
            return None, 5
        return (
            text[: column.width].ljust(column.width if column.kind == "CHAR" else 0),
            None,
        )
    try:
        value = _convert(text, column, layout) if text.isascii() else None
    except ValueError:
        value = None
    return value, 3 if value is None else None


def unpack_archive(content):
    """Return (entry, bytes or None if corrupt) per ZIP entry; None without a central directory."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return [(entry, _read_member(archive, entry)) for entry in archive.infolist()]


def is_unsafe(name):
    return bool(re.search(r"^/|(^|/)\.\.(/|$)", name))


def get_staged_members(content):
    """Return a name-to-bytes mapping of the archive members that should be staged."""
    members = [
        (e.filename, data)
        for e, data in unpack_archive(content) or []
        if not e.filename.endswith("/")
    ]
    if any(data is None for _, data in members):
        return {}
    return {name: data for name, data in members if not is_unsafe(name)}


def _read_member(archive, entry):
    try:
        return archive.read(entry)
    except Exception:
        return None


def _convert(text, column, layout):
    trimmed = text.strip(" ")
    if column.kind == "BOOLEAN":
        return _BOOLEANS.get(trimmed.lower())
    if column.kind in _BITS:
        limit = 2 ** (_BITS[column.kind] - 1)
        is_integer = re.fullmatch(r"[+-]?\d+", trimmed)
        return int(trimmed) if is_integer and -limit <= int(trimmed) < limit else None
    if column.kind == "DECIMAL":
        if not re.fullmatch(r"[+-]?\d+(\.\d+)?", trimmed):
            return None
        value = Decimal(trimmed).quantize(
            Decimal(1).scaleb(-column.scale), ROUND_HALF_UP, Context(999)
        )
        return value if abs(value) < 10 ** (column.precision - column.scale) else None
    patterns = (
        [_DATE_PATTERN]
        if column.kind == "DATE"
        else [_TIMESTAMP_PATTERNS[fmt] for fmt in layout.time_formats]
    )
    for pattern in patterns:
        if match := re.fullmatch(pattern, text):
            parts = {name: int(digits) for name, digits in match.groupdict().items()}
            return (date if column.kind == "DATE" else datetime)(**parts)
    return None


def _multiline_records(text, layout):
    body = "".join(io.StringIO(text, newline="").readlines()[layout.header_lines :])
    records, state = [[]], "start"
    for character in body:
        if state == "quoted":
            state = "closed" if character == '"' else state
        elif character in "\r\n":
            records.append([])
            state = "start"
            continue
        elif character == layout.delimiter:
            state = "start"
        else:
            state = "quoted" if character == '"' and state != "plain" else "plain"
        records[-1].append(character)
    return ["".join(record) for record in records if record]
