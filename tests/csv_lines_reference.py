"""A plain-Python reading of delivered CSV lines, written from the format rules,
used as the brute-force reference for the Spark parser."""

from __future__ import annotations

import re

INTEGER = re.compile(r"\s*[+-]?[0-9]+\s*")
DECIMAL = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*")


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(text: str):
    """Return (fields, closed): fields as raw text values (None for empty) and
    whether every quoted field closed right before a comma or the end."""
    fields, i, n, ok = [], 0, len(text), True
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            closed = False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if not closed or (j < n and text[j] != ","):
                ok = False
                if not closed:
                    fields.append("".join(buf) or None)
                    return fields, ok
                # skip junk after the closing quote up to the next comma
                while j < n and text[j] != ",":
                    j += 1
            fields.append("".join(buf) or None)
            i = j
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j] or None)
            i = j
        if i >= n:
            return fields, ok
        i += 1  # the comma
        if i == n:
            fields.append(None)
            return fields, ok


def read(line: str, layout):
    """(reason, typed values) for one non-header line."""
    text = clean(line)
    if text == "":
        return "empty", None
    fields, ok = split(text)
    values, numbers_ok = [], True
    for k, (name, kind) in enumerate(layout):
        raw = fields[k] if k < len(fields) else None
        if kind == "string":
            values.append(raw)
            continue
        pattern = INTEGER if kind == "bigint" else DECIMAL
        good = raw is not None and pattern.fullmatch(raw) is not None
        if kind == "bigint":
            value = int(raw.strip()) if good and -(2**63) <= int(raw.strip()) < 2**63 else None
            numbers_ok = numbers_ok and value is not None
        else:
            value = float(raw.strip()) if good else None
            numbers_ok = numbers_ok and (raw is None or good)
        values.append(value)
    if not ok or len(fields) != len(layout):
        return "field_count", values
    if not numbers_ok:
        return "bad_number", values
    return None, values
